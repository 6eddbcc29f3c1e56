"""Verdicts from an analog library stored beforehand.

The library is built once (``kairos.plans.storage.build_library``) and serves many runs. They scale, search and look up
outcomes in the stored tables alone: nothing is fitted, and new candles only move the queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import regime_of
from kairos.operators.indicators import add_indicators, feature_vector, features_complete
from kairos.operators.library import apply_scaler
from kairos.params import SearchParams
from kairos.plans.search import VERDICT_COLUMNS, verdict_table
from kairos.plans.stages import bars, shared_features
from kairos.plans.storage import build_library
from kairos.session import work_path
from kairos.sources import store


def stored_library(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Library rows with their outcomes, joined by symbol and time."""
    outcomes = store.read_parquet(spark, paths["outcomes"], store.OUTCOME_SCHEMA)
    return store.read_parquet(spark, paths["library"], store.LIBRARY_SCHEMA).join(
        outcomes.select("symbol", "ts", "fwd_max_up", "fwd_max_down"), ["symbol", "ts"])


def stored_verdicts(indicators: DataFrame, paths: dict[str, str], p: SearchParams = SearchParams()) -> DataFrame:
    """Verdict of every row of an indicator table that has all search features.

    Rows whose symbol the stored scaler lacks get one without matches.
    """
    spark = indicators.sparkSession
    rows = indicators.filter(features_complete()).select(
        "symbol", regime_of(F.col("ema_trend")).alias("regime"), F.col("ts").alias("query_ts"), F.col("bar_idx").alias("q_bar_idx"),
        feature_vector().alias("vec"))
    scaled = apply_scaler(rows, store.read_parquet(spark, paths["scaler"], store.SCALER_SCHEMA), "vec", "qvec")
    return verdict_table(scaled, stored_library(spark, paths), p)


def newest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of each symbol's newest bar that has all search features; no labels and no scaler are computed."""
    rows = add_indicators(bars(spark, data_dir)).filter(features_complete())
    newest = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return rows.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n")


def cycle_from_library(spark: SparkSession, data_dir: str, paths: dict[str, str], p: SearchParams = SearchParams()) -> DataFrame:
    """One scheduled cycle: each symbol's newest bar against the stored library."""
    newest = newest_indicators(spark, data_dir).checkpoint()
    return stored_verdicts(newest, paths, p).select(*VERDICT_COLUMNS)


def stored_library_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the library of all candles, then run a cycle from the stored tables."""
    paths = build_library(shared_features(spark, data_dir), work_path(spark, "stored_library"))
    return cycle_from_library(spark, data_dir, paths)
