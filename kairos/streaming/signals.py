"""Verdicts for newly closed or corrected bars against a stored analog library.

The library, scaler and outcomes are built in batch
(``kairos.plans.storage.build_library``). Each micro-batch of feature
changes is vectorised, scaled with the stored scaler, searched against the
stored library of the bar's own regime (same embargo and k as the batch
cycle), and its verdicts are merged into the verdict table by
(symbol, query_ts): a changed bar replaces its earlier verdict, and a
replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.expressions import symbol_slug
from kairos.params import SearchParams
from kairos.plans.search import VERDICT_COLUMNS
from kairos.plans.stored import stored_verdicts
from kairos.sources.merge import merge_into, read_or_empty
from kairos.streaming.features import FEATURE_SCHEMA

VERDICT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("query_ts", T.TimestampType()),
    T.StructField("regime", T.StringType()), T.StructField("n_matches", T.LongType()),
    T.StructField("win_rate", T.DoubleType()), T.StructField("expectancy", T.DoubleType()),
    T.StructField("avg_rr", T.DoubleType()), T.StructField("signal", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("symbol_slug", T.StringType())])


def _paths(root: str) -> dict[str, str]:
    return {n: f"{root}/{n}" for n in ("verdicts", "checkpoint")}


def _process(df: DataFrame, batch_id: int, root: str, library_paths: dict[str, str],
             p: SearchParams) -> None:
    spark = df.sparkSession
    # Several versions of a bar may arrive together: the newest counts.
    versions = F.struct(*[c for c in df.columns if c not in ("symbol", "ts")])
    newest = df.groupBy("symbol", "ts").agg(F.max_by(versions, "batch_id").alias("r")).select("symbol", "ts", "r.*").checkpoint()
    found = stored_verdicts(newest.filter("NOT deleted"), library_paths, p).select(*VERDICT_COLUMNS, F.lit(False).alias("deleted"))
    # Bars that were withdrawn or lack a feature now take back the verdict they may have had.
    without = newest.select("symbol", F.col("ts").alias("query_ts")).join(found, ["symbol", "query_ts"], "left_anti")
    v = (found.unionByName(without.withColumn("deleted", F.lit(True)), allowMissingColumns=True)
         .withColumn("symbol_slug", symbol_slug("symbol")))
    merge_into(spark, _paths(root)["verdicts"], v, ["symbol", "query_ts"], ["symbol_slug"],
               VERDICT_SCHEMA)


def run_signal_stream(spark: SparkSession, feature_changes: str, root: str,
                      library_paths: dict[str, str], p: SearchParams = SearchParams()):
    schema = T.StructType(FEATURE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    src = spark.readStream.schema(schema).parquet(feature_changes)
    query = (src.writeStream
             .foreachBatch(lambda df, bid: _process(df, bid, root, library_paths, p))
             .option("checkpointLocation", _paths(root)["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def verdict_table_stored(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, _paths(root)["verdicts"], VERDICT_SCHEMA).filter("NOT deleted").drop("deleted", "symbol_slug")
