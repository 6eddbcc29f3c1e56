"""Jobs that persist tables: gold table, scaler, regime library, outcomes,
candle CSV files and candles landed from raw pages."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.expressions import symbol_slug, timeframe_ms
from kairos.operators.library import scaler_table
from kairos.operators.settle import settle_candles
from kairos.plans.candles import lookback
from kairos.plans.stages import GOLD_COLUMNS, features, gold_rows, settled, shared_features
from kairos.session import apply_job_conf, work_path
from kairos.sources import pages as pg
from kairos.sources import store
from kairos.sources.tables import read_table

log = logging.getLogger(__name__)
UTC = dt.timezone.utc


def gold_feature_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the gold table from raw candles, store it, and return the stored rows."""
    out = out or work_path(spark, "gold")
    store.write_parquet(gold_rows(features(spark, data_dir)).select(*GOLD_COLUMNS), out)
    return store.read_parquet(spark, out, store.GOLD_SCHEMA)


def gold_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table twice to one place and read it back: one copy, no loss."""
    out = work_path(spark, "gold_io")
    gold = gold_rows(shared_features(spark, data_dir)).select(*GOLD_COLUMNS)
    store.write_parquet(gold, out)
    store.write_parquet(gold, out)
    return store.read_parquet(spark, out, store.GOLD_SCHEMA)


def gold_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table as CSV for other tools (twice, replacing) and read it back without loss."""
    out = work_path(spark, "gold_csv")
    gold = gold_rows(shared_features(spark, data_dir)).select(*GOLD_COLUMNS)
    store.write_exact_csv(gold, out)
    store.write_exact_csv(gold, out)
    return store.read_exact_csv(spark, out, store.GOLD_SCHEMA)


def scaler_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted scaler (twice, replacing) and load it back."""
    out = work_path(spark, "scaler")
    scaler = scaler_table(features(spark, data_dir)).checkpoint(eager=True)
    store.write_parquet(scaler, out)
    store.write_parquet(scaler, out)
    return store.read_parquet(spark, out, store.SCALER_SCHEMA)


def build_library(feature_df: DataFrame, root: str) -> dict[str, str]:
    """Persist scaler, regime-partitioned library, outcomes and vector counts under ``root``."""
    spark = feature_df.sparkSession
    gold = gold_rows(feature_df)
    paths = {name: f"{root}/{name}" for name in ("scaler", "library", "outcomes", "counts")}
    store.write_parquet(scaler_table(feature_df), paths["scaler"])
    store.write_parquet(gold.select("symbol", "ts", "bar_idx", F.col("svec").alias("vec"), "regime"),
                        paths["library"], partition_by=("regime",))
    store.write_parquet(gold.select(*GOLD_COLUMNS), paths["outcomes"])
    counts = (spark.read.parquet(paths["library"]).groupBy("symbol", "regime")
              .agg(F.count(F.lit(1)).alias("n_vectors")))
    store.write_parquet(counts, paths["counts"])
    for row in spark.read.parquet(paths["counts"]).groupBy("regime").agg(F.sum("n_vectors")).collect():
        log.info("library regime %s: %s vectors", row[0], row[1])
    return paths


def analog_library_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the scaler, the regime library and the outcomes; return the library."""
    paths = build_library(shared_features(spark, data_dir), work_path(spark, "library"))
    return store.read_parquet(spark, paths["library"], store.LIBRARY_SCHEMA) \
        .select("symbol", "regime", "ts", "bar_idx", "vec")


def load_regime(spark: SparkSession, library_path: str, regime: str) -> DataFrame:
    """One regime of a stored library; the filter prunes to that partition."""
    return (store.read_parquet(spark, library_path, store.LIBRARY_SCHEMA)
            .filter(F.col("regime") == F.lit(regime)))


def regime_library_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the library partitioned by regime and load the LONG regime alone."""
    out = work_path(spark, "library_io")
    gold = gold_rows(features(spark, data_dir))
    store.write_parquet(gold.select("symbol", "ts", "bar_idx", F.col("svec").alias("vec"), "regime"),
                        out, partition_by=("regime",))
    return load_regime(spark, out, "LONG").select("symbol", "regime", "ts", "bar_idx", "vec")


def outcomes_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the outcomes (gold rows, both regimes) and load them back."""
    out = work_path(spark, "outcomes")
    store.write_parquet(gold_rows(features(spark, data_dir)).select(*GOLD_COLUMNS), out)
    return store.read_parquet(spark, out, store.OUTCOME_SCHEMA).select(
        "symbol", "ts", "bar_idx", "close", "fwd_max_up", "fwd_max_down")


CSV_PARTITIONS = (T.StructField("symbol_slug", T.StringType()), T.StructField("timeframe", T.StringType()))


def candle_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write settled candles as CSV per symbol slug and timeframe; read them back."""
    out = work_path(spark, "candle_csv")
    candles = settled(spark, data_dir).withColumn("symbol_slug", symbol_slug("symbol"))
    store.write_candle_csv(candles.hint("rebalance", "symbol_slug", "timeframe"), out, partition_by=("symbol_slug", "timeframe"))
    back = store.read_candle_csv(spark, out, CSV_PARTITIONS)
    return back.select("symbol_slug", "timeframe", F.col("timestamp").alias("ts"),
                       "open", "high", "low", "close", "volume")


def land_pages(pages: DataFrame, as_of: dt.datetime | None = None, years: float | None = None):
    """Parsed, complete candles settled per (symbol, timeframe, ts), and the rejects."""
    parsed = pg.page_candles(pages)
    good = pg.complete_candles(parsed)
    landed = settle_candles(good, key=("symbol", "timeframe", "ts"))
    if as_of is not None and years is not None:
        landed = lookback(landed, as_of, years)
    return landed, pg.page_rejects(pages)


def resume_points(landed: DataFrame) -> DataFrame:
    """Where the next fetch of each series starts: last candle plus one timeframe, in ms."""
    return (landed.groupBy("symbol", "timeframe").agg(F.max("ts").alias("last_ts"))
            .withColumn("next_since_ms", F.unix_millis("last_ts") + timeframe_ms("timeframe")))


def ingest_pages(pages: DataFrame, root: str, as_of: dt.datetime | None = None,
                 years: float | None = None) -> dict[str, str]:
    """Land pages under ``root``: candles per slug/timeframe, rejects, resume points.

    The job is a pure function of the pages, and each output replaces its
    partitions, so rerunning it after a stop leaves the same tables.
    """
    landed, rejects = land_pages(pages, as_of, years)
    paths = {"candles": f"{root}/candles", "rejects": f"{root}/rejects", "cursor": f"{root}/cursor"}
    # Each series goes to few tasks: else every task would write a file for every series.
    store.write_parquet(landed.withColumn("symbol_slug", symbol_slug("symbol")).hint("rebalance", "symbol_slug", "timeframe"),
                        paths["candles"], partition_by=("symbol_slug", "timeframe"), dynamic=True)
    store.write_parquet(rejects, paths["rejects"])
    store.write_parquet(resume_points(read_landed(pages.sparkSession, paths["candles"])), paths["cursor"])
    return paths


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed candles with their slug partition column typed as a string."""
    schema = T.StructType(store.CANDLE_SCHEMA.fields + [T.StructField("symbol_slug", T.StringType())])
    return spark.read.schema(schema).parquet(path)


HISTORY_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def candle_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw pages as a deduplicated candle table inside a 3-year window."""
    apply_job_conf(spark)
    pages = read_table(spark, data_dir, "candle_pages")
    paths = ingest_pages(pages, work_path(spark, "history"), HISTORY_AS_OF, 3)
    return (read_landed(spark, paths["candles"])
            .select("symbol", "timeframe", "ts", "open", "high", "low", "close", "volume", "batch_no"))


def candle_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry of every valid page; no deduplication."""
    apply_job_conf(spark)
    return pg.page_candles(read_table(spark, data_dir, "candle_pages"))


def page_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and entries that cannot become candles, each with a reason."""
    apply_job_conf(spark)
    return pg.page_rejects(read_table(spark, data_dir, "candle_pages"))


def epoch_ms_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (symbol, epoch_ms) of the pages as a UTC timestamp and back."""
    apply_job_conf(spark)
    e = pg.page_entries(read_table(spark, data_dir, "candle_pages")).filter(
        (F.col("n_values") == 6) & F.col("epoch_ms").isNotNull())
    return (e.select("symbol", "epoch_ms").distinct()
            .withColumn("ts", F.timestamp_millis("epoch_ms"))
            .withColumn("back_ms", F.unix_millis("ts")))
