"""Feature vectors, the per-symbol scaler and the regime library.

The scaler is fitted per symbol (momentum is in price units) over that
symbol's gold rows: mean and population deviation of each of the fourteen
features, a deviation of 0 becoming 1. Scaling is done in place with
window aggregates over the symbol partition, which the indicator windows
already produced, so scaling needs neither a join nor another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import regime_of
from kairos.operators.indicators import feature_vector, features_complete, row_complete
from kairos.params import FEATURES


def mark_rows(features: DataFrame) -> DataFrame:
    """Add ``has_features`` (all fourteen present), ``is_gold`` (all indicators
    and labels present), ``regime`` and the unscaled ``vec``."""
    return (features
            .withColumn("has_features", features_complete())
            .withColumn("is_gold", row_complete())
            .withColumn("regime", regime_of(F.col("ema_trend")))
            .withColumn("vec", F.when(F.col("has_features"), feature_vector())))


def scale_in_place(marked: DataFrame, out: str = "svec") -> DataFrame:
    """Scale every bar's vector with its symbol's gold-row means and scales."""
    w = Window.partitionBy("symbol")
    gold = F.col("is_gold")
    scaled = []
    for name in FEATURES:
        x = F.col(name).cast("double")
        mean = F.avg(F.when(gold, x)).over(w)
        sd = F.stddev_pop(F.when(gold, x)).over(w)
        scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        scaled.append((x - mean) / scale)
    return marked.withColumn(out, F.when(F.col("has_features") & F.count(F.when(gold, 1)).over(w).__gt__(0),
                                         F.array(*scaled)))


def scaler_table(marked: DataFrame) -> DataFrame:
    """One row per (symbol, pos): feature name, mean and scale over gold rows."""
    gold = marked.filter(F.col("is_gold"))
    aggs = []
    for i, name in enumerate(FEATURES):
        x = F.col(name).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = gold.groupBy("symbol").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).cast("int").alias("pos"), F.lit(name).alias("feature"),
                 F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, name in enumerate(FEATURES)])
    return (wide.select("symbol", F.explode(entries).alias("e"))
            .select("symbol", "e.pos", "e.feature", "e.mean", "e.scale"))


def apply_scaler(rows: DataFrame, scaler: DataFrame, vec: str = "vec", out: str = "vec") -> DataFrame:
    """Scale vectors with a stored scaler table; symbols that it lacks get a null vector."""
    packed = (scaler.groupBy("symbol")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "mean", "scale"))).alias("_sc")))
    return (rows.join(packed, "symbol", "left")
            .withColumn(out, F.zip_with(F.col(vec), F.col("_sc"),
                                        lambda x, s: (x - s["mean"]) / s["scale"]))
            .drop("_sc"))
