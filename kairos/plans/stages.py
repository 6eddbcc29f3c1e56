"""Shared stages: settled candles -> 4h bars -> indicators, labels and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.operators.indicators import add_indicators, add_labels
from kairos.operators.library import mark_rows, scale_in_place
from kairos.operators.resample import resample_delivered
from kairos.operators.settle import settle_candles
from kairos.params import INDICATORS, LABELS, IndicatorParams
from kairos.session import apply_job_conf, checkpoint_root
from kairos.sources.tables import read_candles

GOLD_COLUMNS = ("symbol", "ts", "bar_idx", "open", "high", "low", "close", "volume") + INDICATORS + LABELS


def settled(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return settle_candles(read_candles(spark, data_dir))


def bars(spark: SparkSession, data_dir: str, width: str = "4h") -> DataFrame:
    apply_job_conf(spark)
    return resample_delivered(read_candles(spark, data_dir), width)


def features_of_bars(bar_df: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Indicators, labels, row marks and the scaled vector ``svec`` for every bar."""
    return scale_in_place(mark_rows(add_labels(add_indicators(bar_df, p), p)))


def features(spark: SparkSession, data_dir: str, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    return features_of_bars(bars(spark, data_dir), p)


def shared_features(spark: SparkSession, data_dir: str,
                    p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """The feature table, materialised once for plans that read it from several
    branches (queries, library, chunk summaries). Column pruning makes those
    branches differ, so Spark would not reuse their exchanges and would rerun
    the whole window chain per branch. A reliable checkpoint writes it to
    the shared checkpoint folder, which also cuts the long window lineage and
    survives the loss of an executor.
    """
    checkpoint_root(spark)
    return features(spark, data_dir, p).checkpoint(eager=True)


def gold_rows(feature_df: DataFrame) -> DataFrame:
    return feature_df.filter(F.col("is_gold"))


def library_rows(feature_df: DataFrame) -> DataFrame:
    """Scaled library vectors with the outcome payload, one per gold row."""
    return (gold_rows(feature_df)
            .select("symbol", "regime", "ts", "bar_idx", F.col("svec").alias("vec"),
                    "close", "fwd_max_up", "fwd_max_down"))
