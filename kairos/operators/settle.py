"""Settling delivered candle rows: one row per key, the latest fetch winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle_candles(candles: DataFrame, key: tuple[str, ...] = ("symbol", "ts"),
                   version: str = "batch_no") -> DataFrame:
    """Keep, per key, the row with the highest ``version``.

    Rows that tie on key and version are exact copies, so the pick is
    unique. Values are kept as delivered, NULLs included. This is an
    aggregate keyed by the whole key: copies and superseded versions
    collapse map-side before the shuffle, and a hot symbol spreads over
    many tasks because the key includes the candle time. The keys come out as
    grouping columns, so filters on them reach the scan.
    """
    cols = candles.columns
    return (candles.groupBy(*key)
            .agg(F.max_by(F.struct(*[c for c in cols if c not in key]), F.col(version)).alias("_row"))
            .select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in cols]))
