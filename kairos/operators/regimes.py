"""Trend regime runs: how long each LONG or SHORT stretch of bars lasts.

A run is a maximal stretch of consecutive bars (in ``bar_idx`` order) of one
symbol whose 200-bar trend flag does not change. Only bars that have the
200-bar average count; the warm-up bars before it carry no trend.

The runs are found with one sorted window pass per symbol over the bar
series (bounded by time span / bar width, not by candle count): a bar opens
a run when its regime differs from the previous bar's, and a running sum of
those openings numbers the runs. The per-run and per-regime aggregates are
partial-then-final, over tables no larger than the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import regime_of


def regime_runs(feature_df: DataFrame) -> DataFrame:
    """One row per run: symbol, run_no (from 1), regime, first/last bar and time,
    n_bars, and ``current`` when the run holds the symbol's newest bar."""
    rows = (feature_df.filter(F.col("ema_200").isNotNull())
            .select("symbol", "ts", "bar_idx", regime_of(F.col("ema_trend")).alias("regime")))
    w = Window.partitionBy("symbol").orderBy("bar_idx")
    opens = F.coalesce(F.col("regime") != F.lag("regime").over(w), F.lit(True)).cast("int")
    numbered = (rows.withColumn("_open", opens)
                .withColumn("run_no", F.sum("_open").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .withColumn("_current", F.col("run_no") == F.max("run_no").over(
                    Window.partitionBy("symbol"))))
    return (numbered.groupBy("symbol", "run_no", "regime")
            .agg(F.min("bar_idx").alias("first_bar_idx"), F.max("bar_idx").alias("last_bar_idx"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_bars"), F.max("_current").alias("current")))


def regime_transitions(feature_df: DataFrame) -> DataFrame:
    """Per symbol and regime: runs, bars, mean and longest run, the runs entered
    by a flip (every run but the symbol's first), and ``current`` when the
    newest bar's run is of this regime."""
    return (regime_runs(feature_df)
            .groupBy("symbol", "regime")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.sum("n_bars").alias("n_bars"),
                 F.avg("n_bars").alias("avg_run_bars"),
                 F.max("n_bars").alias("max_run_bars"),
                 F.sum((F.col("run_no") > 1).cast("long")).alias("flips_in"),
                 F.max("current").alias("current")))
