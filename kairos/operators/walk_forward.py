"""What was known when each month began: the library of that month and its scaler.

Moments are summed per symbol and month and then added up from month to month, so a scaler
for every month costs one pass. They are taken around the symbol's first library
row, which keeps them exact for constant features and accurate for all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import series_window
from kairos.params import FEATURES

MONTH = "interval 1 month"


def month_of(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def add_known_from(features: DataFrame, horizon: int = 12, bar_hours: int = 4) -> DataFrame:
    """Add ``known_from``: the start of the first month that begins with the bar's outcome known."""
    end = F.lead("ts", horizon).over(series_window()) + F.expr(f"interval {bar_hours} hours")
    month = month_of(end)
    return features.withColumn("known_from", F.when(end == month, month).otherwise(month + F.expr(MONTH)))


def monthly_scalers(gold: DataFrame) -> DataFrame:
    """Per symbol and month with gold rows: ``n_library``, ``last_known`` (highest ``bar_idx``), ``mean`` and ``scale``.

    ``gold`` has ``known_from`` and the unscaled ``vec``. Months without any library row have ``n_library`` 0.
    """
    first = gold.groupBy("symbol").agg(F.min_by("vec", "ts").alias("origin"))
    away = gold.join(first, "symbol").select("symbol", "bar_idx", "known_from", *[
        (F.col("vec")[i] - F.col("origin")[i]).alias(f"d{i}") for i in range(len(FEATURES))])
    sums = away.groupBy("symbol", F.col("known_from").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.max("bar_idx").alias("last"),
        *[F.sum(f"d{i}").alias(f"s{i}") for i in range(len(FEATURES))],
        *[F.sum(F.col(f"d{i}") * F.col(f"d{i}")).alias(f"q{i}") for i in range(len(FEATURES))])
    asked = gold.select("symbol", month_of(F.col("ts")).alias("month")).distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.sum(name).over(so_far)
    n = total("n")
    means, scales = [], []
    for i in range(len(FEATURES)):
        mean = total(f"s{i}") / n
        deviation = F.sqrt(F.greatest(total(f"q{i}") / n - mean * mean, F.lit(0.0)))
        means.append(F.col("origin")[i] + mean)
        scales.append(F.when(deviation == 0, F.lit(1.0)).otherwise(deviation))
    return (sums.join(asked, ["symbol", "month"], "full").join(first, "symbol")
            .select("symbol", "month", "asked", F.coalesce(n, F.lit(0)).cast("long").alias("n_library"),
                    F.max("last").over(so_far).alias("last_known"), F.array(*means).alias("mean"), F.array(*scales).alias("scale"))
            .filter("asked").drop("asked"))
