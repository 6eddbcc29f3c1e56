"""Trend, momentum, volatility and volume indicators, and forward labels.

All are computed per symbol over its bar series in ``bar_idx`` order, so a
lookback of n counts bars, not hours; gaps between bars are ignored. Ratios
use ``try_divide``: a zero divisor gives NULL, never infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import full_frame, pct_change, ratio_change, series_window
from kairos.operators.smoothing import Smoother, add_smoothed
from kairos.params import FEATURES, INDICATORS, LABELS, IndicatorParams


def add_indicators(bars: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """The sixteen indicator columns for every bar (warm-up bars get NULLs)."""
    w = series_window()
    idx = F.col("bar_idx")
    prev_close = F.lag("close", 1).over(w)
    df = (bars
          .withColumn("_gain", F.when(idx >= 1, F.greatest(F.col("close") - prev_close, F.lit(0.0))))
          .withColumn("_loss", F.when(idx >= 1, F.greatest(prev_close - F.col("close"), F.lit(0.0))))
          .withColumn("_tr", F.when(idx >= 1, F.greatest(
              F.col("high") - F.col("low"),
              F.abs(F.col("high") - prev_close),
              F.abs(F.col("low") - prev_close))))
          .withColumn("price_change_1", pct_change("close", p.change_short, w))
          .withColumn("price_change_5", pct_change("close", p.change_long, w))
          .withColumn("momentum_10", F.col("close") - F.lag("close", p.momentum_short).over(w))
          .withColumn("momentum_20", F.col("close") - F.lag("close", p.momentum_long).over(w))
          .withColumn("_lo", full_frame(F.min("low"), w, -(p.range_len - 1), 0))
          .withColumn("_hi", full_frame(F.max("high"), w, -(p.range_len - 1), 0))
          .withColumn("range_position", F.try_divide(F.col("close") - F.col("_lo"),
                                                     F.col("_hi") - F.col("_lo")))
          .withColumn("volume_change", pct_change("volume", 1, w))
          .withColumn("volume_sma_10", full_frame(F.avg("volume"), w, -(p.volume_sma - 1), 0))
          .withColumn("higher_highs", F.when(F.col("high") > F.lag("high", 1).over(w), 1)
                      .otherwise(0).cast("int"))
          .withColumn("lower_lows", F.when(F.col("low") < F.lag("low", 1).over(w), 1)
                      .otherwise(0).cast("int"))
          .withColumn("pv_divergence", F.when((F.col("price_change_1") > 0)
                                              & (F.col("volume_change") < 0), 1)
                      .otherwise(0).cast("int")))
    df = df.withColumn("volume_trend", pct_change("volume_sma_10", 1, w))
    # Smoothed as distance from the first close, so that a flat series has exactly its price as average.
    df = df.withColumn("_first_close", F.first("close", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    df = df.withColumn("_from_first", F.col("close") - F.col("_first_close"))
    df = add_smoothed(df, [
        Smoother("ema_200", "_from_first", p.ema, 2.0 / (p.ema + 1), 0),
        Smoother("_avg_gain", "_gain", p.rsi, 1.0 / p.rsi, 1),
        Smoother("_avg_loss", "_loss", p.rsi, 1.0 / p.rsi, 1),
        Smoother("atr", "_tr", p.atr, 1.0 / p.atr, 1),
    ], block=p.smoothing_block)
    df = (df
          .withColumn("ema_200", F.col("_first_close") + F.col("ema_200"))
          .withColumn("ema_trend", F.when(F.col("close") > F.col("ema_200"), 1)
                      .otherwise(-1).cast("int"))
          .withColumn("price_vs_ema", F.try_divide(F.col("close") - F.col("ema_200"),
                                                   F.col("ema_200")))
          .withColumn("rsi_14", F.try_divide(F.lit(100.0) * F.col("_avg_gain"),
                                             F.col("_avg_gain") + F.col("_avg_loss")))
          .withColumn("volatility_change",
                      ratio_change(F.col("atr"), F.lag("atr", p.volatility_lag).over(w))))
    return df.drop("_gain", "_loss", "_tr", "_lo", "_hi", "_avg_gain", "_avg_loss",
                   "_first_close", "_from_first")


def add_labels(df: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Best and worst move over the next ``horizon`` bars, relative to the close.

    The current bar is excluded; NULL unless all ``horizon`` bars follow.
    """
    w = series_window()
    h = p.horizon
    return (df
            .withColumn("fwd_max_up", ratio_change(full_frame(F.max("high"), w, 1, h), F.col("close")))
            .withColumn("fwd_max_down", ratio_change(full_frame(F.min("low"), w, 1, h), F.col("close"))))


def features_complete() -> F.Column:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def row_complete() -> F.Column:
    """True when every indicator and both labels are present (a gold row)."""
    cond = F.lit(True)
    for c in INDICATORS + LABELS:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_vector() -> F.Column:
    """The fourteen search features as one double array, in vector order."""
    return F.array(*[F.col(c).cast("double") for c in FEATURES])
