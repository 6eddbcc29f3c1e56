"""Planning the page requests that fetch missing and incomplete candles again.

Candles are first gathered into pages of slots, aligned to the epoch, so a hot series spreads over many tasks.
Only the faulty slots of each page go on to the plan of their series, whose requests
depend on each other: 16 bytes for each faulty slot, whose number the time span bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.functions.expressions import timeframe_ms
from kairos.session import ship_package

PAGE_SLOTS = 1000


def cover(slots: np.ndarray, size: int = PAGE_SLOTS) -> list[tuple[int, int]]:
    """Ranges of positions in the sorted ``slots``, each covering ``size`` slots from its first on."""
    ranges, at = [], 0
    while at < len(slots):
        end = int(np.searchsorted(slots, slots[at] + size))
        ranges.append((at, end))
        at = end
    return ranges


def backfill_requests(settled: DataFrame, size: int = PAGE_SLOTS) -> DataFrame:
    """Requests of ``size`` slots per series, each from the earliest faulty slot that none before it covers.

    A slot between a series' first and last candle is missing without a candle. It is incomplete if its candle lacks the close
    or volume, or was fetched before it closed.
    """
    ship_package(settled.sparkSession)
    width = timeframe_ms("timeframe")
    slot = F.floor(F.unix_millis("ts") / width)
    early = F.unix_millis("fetched_at") < F.unix_millis("ts") + width
    key = ["symbol", "timeframe"]
    pages = settled.filter(width.isNotNull()).select(
        *key, width.alias("width"), slot.alias("slot"), (F.col("close").isNull() | F.col("volume").isNull() | early).alias("incomplete")
    ).groupBy(*key, "width", F.floor(F.col("slot") / size).alias("page")).agg(
        F.min("slot").alias("low"), F.max("slot").alias("high"), F.collect_set("slot").alias("present"),
        F.collect_set(F.when(F.col("incomplete"), F.col("slot"))).alias("incomplete"))
    spans = pages.groupBy(*key, "width").agg(F.min("low").alias("first"), F.max("high").alias("last"))
    every = spans.withColumn("page", F.explode(F.sequence(F.floor(F.col("first") / size), F.floor(F.col("last") / size))))
    own = F.sequence(F.greatest("first", F.col("page") * size), F.least("last", F.col("page") * size + size - 1))
    none = F.array().cast("array<bigint>")
    faulty = every.join(pages.select(*key, "page", "present", "incomplete"), [*key, "page"], "left").select(
        *key, "width", F.array_except(own, F.coalesce("present", none)).alias("missing"), F.coalesce("incomplete", none).alias("incomplete")
    ).filter("size(missing) + size(incomplete) > 0")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        missing, incomplete = (np.concatenate(rows[c].tolist()).astype(np.int64) for c in ("missing", "incomplete"))
        slots = np.concatenate([missing, incomplete])
        order = slots.argsort()
        slots, lacking = slots[order], (order < len(missing)).cumsum()
        width = int(rows["width"].iat[0])
        found = []
        for start, end in cover(slots, size):
            n = int(lacking[end - 1] - (lacking[start - 1] if start else 0))
            found.append((rows["symbol"].iat[0], rows["timeframe"].iat[0], int(slots[start]) * width, int(slots[end - 1]) * width, n, end - start - n))
        return pd.DataFrame(found, columns=["symbol", "timeframe", "since_ms", "until_ms", "n_missing", "n_incomplete"])

    return faulty.groupBy(*key).applyInPandas(
        plan, "symbol string, timeframe string, since_ms long, until_ms long, n_missing long, n_incomplete long")
