"""Candle quality checks and data-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import timeframe_ms


def rejection_reason() -> F.Column:
    """First failing check of a settled candle, or NULL when it is clean."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    any_null = o.isNull() | h.isNull() | lo.isNull() | c.isNull() | v.isNull()
    return (F.when(any_null, F.lit("null_value"))
            .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive_price"))
            .when(v < 0, F.lit("negative_volume"))
            .when((h < F.greatest(o, c)) | (lo > F.least(o, c)), F.lit("inconsistent_range")))


def late_report(settled: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per symbol: settled candles, how many arrived later than ``late_after_s``
    after their close, and the greatest lag in whole seconds."""
    lag_us = (F.unix_micros("fetched_at") - F.unix_micros("ts")
              - timeframe_ms("timeframe") * F.lit(1000))
    return (settled.withColumn("_lag_us", lag_us)
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_candles"),
                 F.count(F.when(F.col("_lag_us") > late_after_s * 1_000_000, 1)).alias("n_late"),
                 F.floor(F.max("_lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds")))


def revision_report(candles: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct candle starts, starts delivered by two or more
    fetches, and exact duplicate rows (NULLs compare equal)."""
    cols = candles.columns
    whole = candles.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy("symbol", "ts").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("batch_no").alias("_batches"))
    return per_key.groupBy("symbol").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("_batches") >= 2, 1)).alias("n_revised"),
        F.sum(F.col("_rows") - F.col("_distinct")).cast("long").alias("n_exact_copies"))


def gap_report(settled: DataFrame, block_ms: int = 86_400_000) -> DataFrame:
    """Per symbol: first and last candle, expected, present and missing slots,
    and the longest run of missing slots between two present candles.

    Gaps are found in two levels so no series lands in one task: inside
    day-long blocks with a window over (symbol, block), then between blocks
    over the small per-block summary.
    """
    tf_us = timeframe_ms("timeframe") * F.lit(1000)
    df = (settled.select("symbol", "timeframe", "ts")
          .withColumn("_blk", F.floor(F.unix_millis("ts") / F.lit(block_ms)))
          .withColumn("_tf_us", tf_us))
    w_in = Window.partitionBy("symbol", "_blk").orderBy("ts")
    df = df.withColumn("_gap", (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w_in)))
                       / F.col("_tf_us") - 1)
    blocks = df.groupBy("symbol", "_blk").agg(
        F.first("timeframe").alias("timeframe"), F.min("ts").alias("_first"),
        F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.max("_gap").alias("_inner_gap"), F.max("_tf_us").alias("_tf_us"))
    w_blk = Window.partitionBy("symbol").orderBy("_blk")
    blocks = blocks.withColumn(
        "_cross_gap",
        (F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w_blk))) / F.col("_tf_us") - 1)
    out = blocks.groupBy("symbol").agg(
        F.first("timeframe").alias("timeframe"), F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"), F.sum("_n").cast("long").alias("present"),
        F.max("_inner_gap").alias("_g1"), F.max("_cross_gap").alias("_g2"),
        F.max("_tf_us").alias("_tf_us"))
    expected = ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.col("_tf_us") + 1)
    longest = F.greatest(F.coalesce("_g1", F.lit(0)), F.coalesce("_g2", F.lit(0)), F.lit(0))
    return out.select("symbol", "timeframe", "first_ts", "last_ts",
                      F.floor(expected).cast("long").alias("expected"), "present",
                      (F.floor(expected).cast("long") - F.col("present")).alias("missing"),
                      F.floor(longest).cast("long").alias("longest_gap_slots"))
