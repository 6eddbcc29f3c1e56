"""Resampling edges, settling, the scaler and page parsing on small made-up rows."""

import random

from kairos.operators.library import mark_rows, scale_in_place, scaler_table
from kairos.operators.resample import resample, resample_delivered
from kairos.operators.settle import settle_candles
from kairos.params import FEATURES
from tests.helpers import close, t

CANDLE = ("symbol string, timeframe string, ts timestamp, open double, high double, low double, "
          "close double, volume double, batch_no long")


def test_resample_bucket_edges_gaps_and_nulls(spark):
    rows = [("S", "1m", t(1, 0, 0), 10.0, 12.0, 9.0, 11.0, 1.0, 1),
            ("S", "1m", t(1, 3, 59), 11.0, 15.0, 10.0, 14.0, 2.0, 1),
            ("S", "1m", t(1, 4, 0), 14.0, 14.0, 13.0, 13.0, 4.0, 1),
            ("S", "1m", t(1, 12, 0), None, 21.0, 19.0, 20.0, None, 1),
            ("S", "1m", t(1, 12, 1), 20.0, 22.0, 18.0, None, None, 1)]
    random.Random(3).shuffle(rows)
    got = sorted(resample(spark.createDataFrame(rows, CANDLE).repartition(3)).collect(),
                 key=lambda r: r["ts"])
    assert [(r["bar_idx"], r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in got] == [
        (0, 10.0, 15.0, 9.0, 14.0, 3.0), (1, 14.0, 14.0, 13.0, 13.0, 4.0), (2, 20.0, 22.0, 18.0, 20.0, 0.0)]


def test_daily_candles_give_no_4h_bars(spark):
    rows = [("D", "1d", t(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1)]
    assert resample(spark.createDataFrame(rows, CANDLE)).count() == 0


def test_settle_keeps_latest_fetch_and_ignores_copies(spark):
    rows = [("S", "1m", t(1), 1.0, 1.0, 1.0, 1.0, 5.0, 1),
            ("S", "1m", t(1), 2.0, 2.0, 2.0, None, 9.0, 3),
            ("S", "1m", t(1), 2.0, 2.0, 2.0, None, 9.0, 3),
            ("S", "1m", t(1), 7.0, 7.0, 7.0, 7.0, 1.0, 2)]
    got = settle_candles(spark.createDataFrame(rows, CANDLE)).collect()
    assert len(got) == 1 and got[0]["batch_no"] == 3 and got[0]["close"] is None


def test_delivered_candles_become_bars_after_one_shuffle(spark):
    rows = [("S", "1m", t(1, hour, 0), float(hour), 30.0 - version, 0.5, 2.0, 1.0, version) for hour in range(12) for version in (2, 1, 2)]
    candles = spark.createDataFrame(rows, CANDLE)
    bars = resample_delivered(candles)
    plan = bars._jdf.queryExecution().executedPlan().toString()
    # One shuffle brings the versions of a bucket's candles together, the other numbers the bars.
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(bars.collect()) == sorted(resample(settle_candles(candles)).collect()) and bars.count() == 3


def _features(spark, values):
    rows = []
    for i, v in enumerate(values):
        row = {c: float(v) for c in FEATURES}
        for c in ("ema_trend", "higher_highs", "lower_lows", "pv_divergence"):
            row[c] = int(v)
        rows.append({"symbol": "S", "ts": t(1 + i), "bar_idx": i, **row,
                     "ema_200": 1.0, "atr": 1.0, "fwd_max_up": 0.1, "fwd_max_down": -0.1})
    return spark.createDataFrame(rows)


def test_scaler_population_deviation_and_constant_feature(spark):
    marked = mark_rows(_features(spark, [0, 4]))
    s = {r["pos"]: r for r in scaler_table(marked).collect()}
    assert close(s[0]["mean"], 2.0) and close(s[0]["scale"], 2.0)
    vecs = sorted(scale_in_place(marked).select("bar_idx", "svec").collect())
    assert close(vecs[0]["svec"][0], -1.0) and close(vecs[1]["svec"][0], 1.0)
    const = mark_rows(_features(spark, [5, 5]))
    s = {r["pos"]: r for r in scaler_table(const).collect()}
    assert close(s[0]["mean"], 5.0) and close(s[0]["scale"], 1.0)
    assert all(close(r["svec"][0], 0.0) for r in scale_in_place(const).collect())


PAGES = "batch_no long, symbol string, timeframe string, since_ms long, fetched_at timestamp, payload string"
