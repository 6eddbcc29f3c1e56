"""Resampling settled candles into OHLCV bars.

A candle belongs to the bucket [start, start + width) that holds its start
time, buckets aligned to UTC midnight. Per bucket: the first non-NULL open,
the greatest high, the least low, the last non-NULL close and the summed
volume (0 when all are NULL). Buckets whose open, high, low or close is NULL
are dropped, and ``bar_idx`` numbers the remaining bars of each series from 0.

The aggregate is partial-then-final, so candles collapse into bars before
the shuffle; only the bar table (bounded by the time span / width per
symbol) is windowed by symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import bucket_start, timeframe_ms
from kairos.operators.settle import settle_candles
from kairos.params import TIMEFRAME_MS

BAR_COLUMNS = ("symbol", "ts", "bar_idx", "open", "high", "low", "close", "volume")


def _bar_aggregates():
    open_key = F.when(F.col("open").isNotNull(), F.col("ts"))
    close_key = F.when(F.col("close").isNotNull(), F.col("ts"))
    return [
        F.min_by("open", open_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_key).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    ]


def _number(bars: DataFrame, series: list[str]) -> DataFrame:
    complete = (F.col("open").isNotNull() & F.col("high").isNotNull()
                & F.col("low").isNotNull() & F.col("close").isNotNull())
    w = Window.partitionBy(*series).orderBy("ts")
    return (bars.filter(complete)
            .withColumn("bar_idx", (F.row_number().over(w) - 1).cast("long")))


def resample(settled: DataFrame, width: str = "4h") -> DataFrame:
    """Bars of one width from settled candles whose timeframe is at most that width."""
    return _resample_buckets(settled.withColumn("_bucket", bucket_start(F.col("ts"), TIMEFRAME_MS[width])), width)


def resample_delivered(candles: DataFrame, width: str = "4h") -> DataFrame:
    """Bars of one width from candles as delivered, which are settled on the way.

    All versions of a bucket's candles go to one task, so settling and resampling share one
    shuffle, and no task sorts more than its share of the buckets.
    """
    buckets = (candles.select("symbol", "timeframe", "ts", "open", "high", "low", "close", "volume", "batch_no",
                              bucket_start(F.col("ts"), TIMEFRAME_MS[width]).alias("_bucket"))
               .repartition("symbol", "_bucket"))
    return _resample_buckets(settle_candles(buckets, key=("symbol", "_bucket", "ts")), width)


def _resample_buckets(settled: DataFrame, width: str) -> DataFrame:
    bars = (settled.filter(timeframe_ms("timeframe") <= F.lit(TIMEFRAME_MS[width]))
            .groupBy("symbol", "_bucket").agg(*_bar_aggregates())
            .withColumnRenamed("_bucket", "ts"))
    return _number(bars, ["symbol"]).select(*BAR_COLUMNS)


def resample_widths(settled: DataFrame, widths: tuple[str, ...] = ("1h", "1d")) -> DataFrame:
    """Bars of several widths in one pass: each candle is fanned out to the
    widths it is eligible for, then aggregated per (symbol, width, bucket)."""
    width_map = F.create_map(*[x for w in widths for x in (F.lit(w), F.lit(TIMEFRAME_MS[w]))])
    fanned = (settled
              .withColumn("width", F.explode(F.filter(F.array(*[F.lit(w) for w in widths]),
                                                      lambda w: width_map[w] >= timeframe_ms("timeframe"))))
              .withColumn("_bucket", bucket_start(F.col("ts"), width_map[F.col("width")])))
    bars = (fanned.groupBy("symbol", "width", "_bucket").agg(*_bar_aggregates())
            .withColumnRenamed("_bucket", "ts"))
    return _number(bars, ["symbol", "width"]).select(
        "symbol", "width", "ts", "bar_idx", "open", "high", "low", "close", "volume")
