"""The stored analog library, refreshed every month and published as one snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.operators.library import scaler_table
from kairos.operators.resample import resample_delivered
from kairos.plans.stages import GOLD_COLUMNS, features_of_bars, gold_rows
from kairos.session import apply_job_conf, work_path
from kairos.sources import store
from kairos.sources.snapshots import publish, snapshot_tables, snapshots
from kairos.sources.tables import read_candles

SCHEMAS = {"gold": store.GOLD_SCHEMA, "scaler": store.SCALER_SCHEMA, "library": store.LIBRARY_SCHEMA, "outcomes": store.OUTCOME_SCHEMA}


def fetch_months(candles: DataFrame) -> DataFrame:
    """``symbol`` and ``snapshot_at``: the months' ends by which a symbol had new rows."""
    return candles.select("symbol", (F.date_trunc("month", "fetched_at") + F.expr("interval 1 month")).alias("snapshot_at")).distinct()


def library_tables(candles: DataFrame) -> dict[str, DataFrame]:
    """Gold table, scaler, regime library and outcomes of delivered candles."""
    features = features_of_bars(resample_delivered(candles)).checkpoint()
    gold = gold_rows(features)
    return {"gold": gold.select(*GOLD_COLUMNS), "scaler": scaler_table(features), "outcomes": gold.select(*GOLD_COLUMNS),
            "library": gold.select("symbol", "ts", "bar_idx", F.col("svec").alias("vec"), "regime")}


def refresh(candles: DataFrame, root: str, at: dt.datetime, changed: DataFrame) -> None:
    """Publish the library of all rows fetched before ``at``.

    Only symbols in ``changed`` are computed; the newest snapshot has the rows of all others.
    """
    spark = candles.sparkSession
    new = library_tables(candles.filter(F.col("fetched_at") < F.lit(at)).join(changed, "symbol", "left_semi"))
    if snapshots(spark, root):
        paths = snapshot_tables(spark, root)
        new = {name: df.unionByName(store.read_parquet(spark, paths[name], SCHEMAS[name]).join(changed, "symbol", "left_anti"))
               for name, df in new.items()}
    publish(spark, root, at, {name: (df, ("regime",) if name == "library" else ()) for name, df in new.items()})


def refresh_monthly(candles: DataFrame, root: str) -> None:
    """Publish every month's snapshot that is not there yet, oldest first."""
    months = fetch_months(candles).checkpoint()
    month = F.expr("interval 1 month")
    every = months.agg(F.explode(F.sequence(F.min("snapshot_at"), F.max("snapshot_at"), month)).alias("at")).select(F.unix_seconds("at"))
    done = snapshots(candles.sparkSession, root)
    for seconds in sorted(row[0] for row in every.collect()):
        at = dt.datetime.fromtimestamp(seconds, dt.timezone.utc)
        if at not in done:
            refresh(candles, root, at, months.filter(F.col("snapshot_at") == F.lit(at)).select("symbol"))


def library_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot for every month of fetches, then describe each from its stored library."""
    apply_job_conf(spark)
    candles, root = read_candles(spark, data_dir), work_path(spark, "library_snapshots")
    refresh_monthly(candles, root)
    schema = "snapshot_at timestamp, symbol string, n_long long, n_short long, last_ts timestamp"
    found = spark.createDataFrame([], schema)
    count = lambda regime: F.count(F.when(F.col("regime") == regime, 1))
    for at in snapshots(spark, root):
        library = store.read_parquet(spark, snapshot_tables(spark, root, at)["library"], store.LIBRARY_SCHEMA)
        found = found.unionByName(library.groupBy("symbol").agg(count("LONG").alias("n_long"), count("SHORT").alias("n_short"), F.max("ts").alias("last_ts"))
                                  .withColumn("snapshot_at", F.lit(at)))
    new = fetch_months(candles).withColumn("has_new_rows", F.lit(True))
    return found.join(new, ["snapshot_at", "symbol"], "left").withColumn("has_new_rows", F.coalesce("has_new_rows", F.lit(False)))
