"""Keyed candle merges: higher fetches win, reruns and regroupings change nothing."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import types as T

from kairos.operators.settle import settle_candles
from kairos.session import work_path
from kairos.sources import merge
from kairos.sources.merge import merge_candles, stored_candles, upsert_candle_days
from kairos.sources.tables import SCHEMAS
from tests.helpers import t

ROWS = [  # symbol, ts, close, batch_no, fetched_at
    ("A", t(1, 0), 1.0, 1, t(1, 1)),
    ("A", t(1, 0), 1.5, 3, t(3, 0)),       # later final version of a partial candle
    ("A", t(1, 0), 1.2, 2, t(4, 0)),       # lower batch fetched later: must not win
    ("A", t(2, 0), 2.0, 2, t(2, 5)),
    ("A", t(2, 0), 2.0, 2, t(2, 5)),       # byte-for-byte copy
    ("B", t(2, 0), None, 2, t(2, 6)),      # null close is kept as delivered
    ("B", t(3, 0), 3.0, 4, t(5, 0)),       # candle arriving days late
    ("C/D:E", t(1, 12), 9.0, 5, t(1, 13)),
]


def _frame(spark, rows):
    data = [(s, "1h", ts, c, c, c, c, 1.0, b, f) for s, ts, c, b, f in rows]
    return spark.createDataFrame(data, SCHEMAS["ohlcv_candles"])


def _sorted(df):
    return sorted(tuple(r) for r in df.select("symbol", "ts", "close", "batch_no").collect())


def test_daily_merges_equal_settling_everything(spark):
    path = work_path(spark, "merge_days")
    initial = [r for r in ROWS if r[4] < t(2)]
    days = sorted({r[4].date() for r in ROWS if r[4] >= t(2)})
    groups = [_frame(spark, [r for r in ROWS if r[4] >= t(2) and r[4].date() == d]) for d in days]
    upsert_candle_days(spark, path, _frame(spark, initial), groups)
    want = _sorted(settle_candles(_frame(spark, ROWS)))
    assert _sorted(stored_candles(spark, path)) == want
    assert ("A", t(1, 0).replace(tzinfo=None), 1.5, 3) in want


def test_repeated_merge_and_other_grouping_leave_the_same_table(spark):
    path = work_path(spark, "merge_repeat")
    merge_candles(spark, path, _frame(spark, ROWS[:3]))
    merge_candles(spark, path, _frame(spark, ROWS[3:]))
    once = _sorted(stored_candles(spark, path))
    merge_candles(spark, path, _frame(spark, ROWS[3:]))
    merge_candles(spark, path, _frame(spark, ROWS[:1]))
    assert _sorted(stored_candles(spark, path)) == once
    other = work_path(spark, "merge_regrouped")
    for row in reversed(ROWS):
        merge_candles(spark, other, _frame(spark, [row]))
    assert _sorted(stored_candles(spark, other)) == once


def test_merge_rewrites_only_touched_days(spark):
    path = work_path(spark, "merge_touch")
    merge_candles(spark, path, _frame(spark, ROWS))
    root = path.replace("file:", "")
    before = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("ts_day=")}
    merge_candles(spark, path, _frame(spark, [("A", t(2, 0), 2.5, 9, t(6) + dt.timedelta(hours=1))]))
    after = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("ts_day=")}
    changed = {d for d in after if after[d] != before.get(d)}
    assert changed == {"ts_day=2024-01-02"}


def test_late_candles_leave_files_of_timely_ones_alone(spark, tmp_path):
    path, files = str(tmp_path / "table"), lambda: {f.name for f in (tmp_path / "table" / "ts_day=2024-01-02").rglob("*.parquet")}
    merge_candles(spark, path, _frame(spark, ROWS))
    timely = files()
    for batch_no in (9, 8):
        merge_candles(spark, path, _frame(spark, [("A", t(2, 0), float(batch_no), batch_no, t(6)), ("D", t(2, 1), 1.0, batch_no, t(7))]))
    assert timely and timely < files()
    assert [r for r in _sorted(stored_candles(spark, path)) if r[1].day == 2 and r[0] != "B"] == [
        ("A", t(2, 0).replace(tzinfo=None), 9.0, 9), ("D", t(2, 1).replace(tzinfo=None), 1.0, 9)]


def test_stopped_merge_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("id", "version", "part")])
    rows = lambda *r: spark.createDataFrame([*r], schema)
    path = str(tmp_path / "table")
    add = lambda new: merge.merge_into(spark, path, new, ["id"], ["part"], schema, version="version")
    add(rows((1, 1, 0), (2, 1, 0), (3, 1, 1)))

    def stop_midway(*_):
        shutil.rmtree(tmp_path / "table" / "part=0")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(merge, "_replace_partitions", stop_midway)
        with pytest.raises(RuntimeError):
            add(rows((2, 2, 0)))
    for _ in range(2):
        add(rows((2, 2, 0)))
        got = merge.read_or_empty(spark, path, schema).collect()
        assert sorted(map(tuple, got)) == [(1, 1, 0), (2, 2, 0), (3, 1, 1)]
