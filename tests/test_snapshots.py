"""Library snapshots: complete, unchanging and safe to stop."""

import datetime as dt

import pytest

from kairos.plans import snapshots as plans
from kairos.sources import snapshots
from kairos.sources.tables import read_candles

UTC = dt.timezone.utc


def _rows(spark, path, name="library"):
    columns = ["symbol", "ts", "round(vec[5], 9)"] if name == "library" else ["symbol", "ts", "close"]
    return sorted(map(tuple, spark.read.parquet(path).selectExpr(*columns).collect()))


def test_snapshots_of_a_growing_table(spark, data_root, tmp_path, monkeypatch):
    symbols = ("NTXN/USDT:USDT", "QRVXA/USDT:USDT", "KEEX/USDT:USDT")
    candles = read_candles(spark, f"{data_root}/sf0.01").filter(f"symbol IN {symbols} AND fetched_at < '2024-11-20'").checkpoint()
    root = str(tmp_path)
    october = candles.filter("fetched_at < '2024-10-01'")
    write = snapshots._manifest

    def stop(root, at):
        if at == dt.datetime(2024, 9, 1, tzinfo=UTC):
            raise RuntimeError("stopped")
        return write(root, at)

    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "_manifest", stop)
        with pytest.raises(RuntimeError):
            plans.refresh_monthly(october.filter("fetched_at >= '2024-06-01'"), root)
    assert snapshots.snapshots(spark, root)[-1] == dt.datetime(2024, 8, 1, tzinfo=UTC)
    plans.refresh_monthly(october, root)
    before = snapshots.snapshot_tables(spark, root)
    kept = _rows(spark, before["library"])
    plans.refresh_monthly(candles, root)
    moments = snapshots.snapshots(spark, root)
    assert moments[-1] == dt.datetime(2024, 12, 1, tzinfo=UTC) and len(moments) == len(set(moments))
    assert snapshots.snapshot_tables(spark, root, dt.datetime(2024, 10, 1, tzinfo=UTC)) == before and _rows(spark, before["library"]) == kept
    whole, newest = plans.library_tables(candles), snapshots.snapshot_tables(spark, root)
    whole["library"].write.parquet(f"{root}/whole")
    assert kept and _rows(spark, newest["library"]) == _rows(spark, f"{root}/whole") != kept
    assert set(newest) == {"gold", "scaler", "library", "outcomes"}
    snapshots.remove_snapshot(spark, root, dt.datetime(2024, 10, 1, tzinfo=UTC))
    assert len(snapshots.snapshots(spark, root)) == len(moments) - 1 and _rows(spark, newest["gold"], "gold")
    with pytest.raises(FileExistsError):
        snapshots.publish(spark, root, moments[-1], {"gold": (whole["gold"], ())})
