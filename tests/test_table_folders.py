"""How many folders and files the stored candle tables have. All prices are made up."""

import datetime as dt
from pathlib import Path

from kairos.plans.storage import ingest_pages
from kairos.streaming import landing
from tests.helpers import t

SYMBOLS = [f"S{i}/USDT" for i in range(12)]


def _pages(spark):
    start = int(t(1).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(i, symbol, "1h", start, t(2), str([[start + 3_600_000 * k, 1, 2, 1, 2, 5] for k in range(40)])) for i, symbol in enumerate(SYMBOLS)]
    return spark.createDataFrame(rows, landing.PAGE_SCHEMA)


def test_one_file_for_each_landed_series(spark, tmp_path):
    # As with much data: small parts of a shuffle are not put together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest_pages(_pages(spark), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [*(tmp_path / "candles").rglob("*.parquet")]
    assert len(files) == len({f.parent for f in files}) == len(SYMBOLS)


def test_landing_stream_stores_candles_by_month(spark, tmp_path):
    _pages(spark).write.parquet(f"{tmp_path}/pages")
    landing.run_landing_stream(spark, f"{tmp_path}/pages", f"{tmp_path}/land")
    assert landing.landed_candles(spark, f"{tmp_path}/land").count() == 40 * len(SYMBOLS)
    assert {f.parent.name for f in Path(tmp_path, "land", "candles").rglob("*.parquet")} == {"month=2024-01"}
