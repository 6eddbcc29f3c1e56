"""Queries over the 4h bar series: bars, indicators, labels, gold rows, vectors, scaler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.operators.library import scaler_table
from kairos.operators.regimes import regime_transitions
from kairos.operators.resample import resample_widths
from kairos.plans.stages import GOLD_COLUMNS, bars, features, gold_rows, settled


def ohlcv_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """4h OHLCV bars per symbol, numbered in time order."""
    return bars(spark, data_dir)


def multi_timeframe_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """1h and 1d bars from one pass over the settled candles."""
    return resample_widths(settled(spark, data_dir), ("1h", "1d"))


def _indicator(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return features(spark, data_dir).select("symbol", "ts", "bar_idx", *cols)


def ema_200(spark, data_dir):
    """200-bar EMA of the close, seeded with the plain mean of the first 200."""
    return _indicator(spark, data_dir, "ema_200")


def ema_trend(spark, data_dir):
    """+1 when the close is above its 200-bar EMA, else -1."""
    return _indicator(spark, data_dir, "ema_trend")


def price_vs_ema(spark, data_dir):
    """Relative distance of the close from its 200-bar EMA."""
    return _indicator(spark, data_dir, "price_vs_ema")


def price_change_1(spark, data_dir):
    """One-bar relative change of the close."""
    return _indicator(spark, data_dir, "price_change_1")


def price_change_5(spark, data_dir):
    """Five-bar relative change of the close."""
    return _indicator(spark, data_dir, "price_change_5")


def momentum_10(spark, data_dir):
    """Close minus the close ten bars earlier."""
    return _indicator(spark, data_dir, "momentum_10")


def momentum_20(spark, data_dir):
    """Close minus the close twenty bars earlier."""
    return _indicator(spark, data_dir, "momentum_20")


def rsi_14(spark, data_dir):
    """Fourteen-bar RSI with Wilder smoothing."""
    return _indicator(spark, data_dir, "rsi_14")


def atr_14(spark, data_dir):
    """Fourteen-bar average true range with Wilder smoothing (column atr)."""
    return _indicator(spark, data_dir, "atr")


def volatility_change(spark, data_dir):
    """Five-bar relative change of the ATR."""
    return _indicator(spark, data_dir, "volatility_change")


def range_position(spark, data_dir):
    """Where the close sits in the last ten bars' low-to-high range."""
    return _indicator(spark, data_dir, "range_position")


def volume_change(spark, data_dir):
    """One-bar relative change of volume."""
    return _indicator(spark, data_dir, "volume_change")


def volume_sma_10(spark, data_dir):
    """Ten-bar simple moving average of volume."""
    return _indicator(spark, data_dir, "volume_sma_10")


def volume_trend(spark, data_dir):
    """One-bar relative change of the ten-bar average volume."""
    return _indicator(spark, data_dir, "volume_trend")


def higher_highs(spark, data_dir):
    """1 when the high exceeds the previous bar's high."""
    return _indicator(spark, data_dir, "higher_highs")


def lower_lows(spark, data_dir):
    """1 when the low is under the previous bar's low."""
    return _indicator(spark, data_dir, "lower_lows")


def pv_divergence(spark, data_dir):
    """1 when the price rose while volume fell."""
    return _indicator(spark, data_dir, "pv_divergence")


def fwd_max_up(spark, data_dir):
    """Highest high of the next twelve bars relative to the close."""
    return _indicator(spark, data_dir, "fwd_max_up")


def fwd_max_down(spark, data_dir):
    """Lowest low of the next twelve bars relative to the close."""
    return _indicator(spark, data_dir, "fwd_max_down")


def drop_incomplete_rows(spark, data_dir):
    """Every 4h bar with ``complete``: does it enter the gold table?"""
    return features(spark, data_dir).select("symbol", "ts", "bar_idx",
                                            F.col("is_gold").alias("complete"))


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows: every indicator and both labels present."""
    return gold_rows(features(spark, data_dir)).select(*GOLD_COLUMNS)


def feature_vector(spark, data_dir):
    """The fourteen search features of each gold row as one vector."""
    return gold_rows(features(spark, data_dir)).select("symbol", "ts", "bar_idx", "vec")


def latest_state(spark, data_dir):
    """Per symbol, the newest bar with all fourteen search features."""
    f = features(spark, data_dir).filter(F.col("has_features"))
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return (f.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
            .select("symbol", "ts", "bar_idx", "close", "regime", "vec"))


def regime_split(spark, data_dir):
    """LONG or SHORT trend regime of every gold row."""
    return gold_rows(features(spark, data_dir)).select("symbol", "ts", "bar_idx", "regime")


def regime_counts(spark, data_dir):
    """Library vectors per symbol and regime."""
    return (gold_rows(features(spark, data_dir)).groupBy("symbol", "regime")
            .agg(F.count(F.lit(1)).alias("n_vectors")))


def scaler_fit(spark, data_dir):
    """Per-symbol mean and population deviation of each search feature."""
    return scaler_table(features(spark, data_dir))


def scaler_transform(spark, data_dir):
    """Every gold row's vector scaled with its symbol's scaler."""
    return (gold_rows(features(spark, data_dir))
            .select("symbol", "ts", "bar_idx", F.col("svec").alias("vec")))


def regime_transition_report(spark, data_dir):
    """Per symbol and trend regime: how many runs, how long they last, how many
    began with a flip, and whether the newest bar's run is of this regime.
    Sizes the two regime libraries and shows how often the search switches."""
    return regime_transitions(features(spark, data_dir))
