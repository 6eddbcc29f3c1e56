"""Deletions, corrections and stops on the way from candles to verdicts. All prices are made up."""

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from kairos.operators.indicators import add_indicators
from kairos.params import INDICATORS, SearchParams
from kairos.plans import search, stored
from kairos.plans.stages import features_of_bars, library_rows
from kairos.plans.storage import build_library
from kairos.session import work_path
from kairos.streaming import features, signals
from kairos.streaming.indicators_state import recompute
from tests.helpers import close, t

DELAY = dt.timedelta(hours=1)


def _candle(symbol, day, hour, batch_no, price=1.5):
    return symbol, "1h", t(day, hour), price, price, price, price, 10.0, batch_no, t(day, hour)


@pytest.fixture(scope="module")
def feature_df(spark):
    rng, rows = np.random.default_rng(9), []
    for symbol, base in (("A", 100.0), ("B", 3.0)):
        price = base * np.exp(np.cumsum(rng.normal(0, 0.02, 420)))
        rows += [(symbol, t(1) + dt.timedelta(hours=4 * i), i, float(p), float(p * 1.01), float(p * 0.99), float(p), float(rng.integers(1, 99)))
                 for i, p in enumerate(price)]
    return features_of_bars(spark.createDataFrame(rows, "symbol string, ts timestamp, bar_idx long, open double, high double, low double, "
                                                        "close double, volume double")).checkpoint()


@pytest.mark.parametrize("price", [1.1, 3.3, None])
def test_stream_and_batch_indicators_agree(spark, feature_df, price):
    series = feature_df.filter("symbol = 'A'").select("symbol", "ts", "bar_idx", "open", "high", "low", "close", "volume")
    if price:
        series = series.select("symbol", "ts", "bar_idx", *[F.lit(price).alias(c) for c in ("open", "high", "low", "close")], "volume")
    batch = add_indicators(series).orderBy("bar_idx").toPandas()
    whole = recompute(batch, None, 0)
    continued = recompute(batch, whole, 300)
    for c in INDICATORS:
        for stream in (whole, continued):
            assert np.allclose(stream[c].astype(float), batch[c].astype(float), rtol=1e-9, atol=1e-12, equal_nan=True), c


def _changes(rows, batch_id, deleted=False):
    names = [f.name for f in features.FEATURE_SCHEMA.fields if f.name != "deleted"]
    return rows.select(*names, F.lit(deleted).alias("deleted"), F.lit(batch_id).cast("long").alias("batch_id"))


def _same(a, b):
    a, b = ({(r.symbol, r.query_ts): r for r in rows} for rows in (a, b))
    return a.keys() == b.keys() and all(
        (a[k].regime, a[k].n_matches, a[k].signal) == (b[k].regime, b[k].n_matches, b[k].signal)
        and all(close(a[k][c], b[k][c]) for c in ("win_rate", "expectancy", "avg_rr")) for k in a)


def test_verdicts_follow_the_newest_version_of_a_bar(spark, feature_df):
    root, p = work_path(spark, "verdict_stream"), SearchParams(k=7)
    paths = build_library(feature_df, f"{root}/library")
    step = lambda df, number: signals._process(df, number, root, paths, p)
    rows = feature_df.filter("bar_idx % 10 = 0")
    wrong = rows.withColumn("ema_trend", -F.col("ema_trend"))
    step(_changes(wrong, 0).unionByName(_changes(rows, 1)), 0)
    batch = search.verdict_table(search.as_queries(rows.filter("has_features")), library_rows(feature_df), p).collect()
    assert batch and _same(signals.verdict_table_stored(spark, root).collect(), batch)
    # One bar is withdrawn, and another loses a feature.
    gone = rows.filter("bar_idx = 300 AND symbol = 'A'")
    incomplete = rows.filter("bar_idx = 310 AND symbol = 'A'").withColumn("rsi_14", F.lit(None).cast("double"))
    step(_changes(gone, 2, deleted=True).unionByName(_changes(incomplete, 2)), 1)
    left = signals.verdict_table_stored(spark, root).collect()
    assert len(left) == len(batch) - 2 and _same(left, [r for r in batch if (r.symbol, r.query_ts) in {(x.symbol, x.query_ts) for x in left}])


def test_stored_library_serves_newer_candles(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    cycle = search.signal_cycle(spark, data_dir).collect()
    assert _same(stored.stored_library_verdict(spark, data_dir).collect(), cycle)
    # A library of the candles up to November: newer candles move the query only.
    old = str(tmp_path / "old")
    spark.read.parquet(f"{data_dir}/ohlcv_candles.parquet").filter("ts < '2024-12-01'").write.parquet(f"{old}/ohlcv_candles.parquet")
    older = search.shared_features(spark, old)
    paths = build_library(older, f"{old}/library")
    got = {r.symbol: r for r in stored.cycle_from_library(spark, data_dir, paths).collect()}
    assert {s: r.query_ts for s, r in got.items()} == {r.symbol: r.query_ts for r in cycle}
    matches = search.regime_matches(stored.apply_scaler(stored.newest_indicators(spark, data_dir).select(
        "symbol", stored.regime_of(F.col("ema_trend")).alias("regime"), F.col("ts").alias("query_ts"), F.col("bar_idx").alias("q_bar_idx"),
        stored.feature_vector().alias("vec")), spark.read.parquet(paths["scaler"]), "vec", "qvec"), library_rows(older))
    counts = {r.symbol: r["count"] for r in matches.groupBy("symbol").count().collect()}
    assert {s: r.n_matches for s, r in got.items()} == {s: counts.get(s, 0) for s in got}
