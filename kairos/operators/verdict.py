"""Summarising the analogs of each query into a verdict.

A match wins when its best upward move beats the size of its worst
downward move (a tie loses, in both regimes). Averages run over all
matches, winners and losers together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.params import SearchParams


def match_statistics(matches: DataFrame, keys: list[str]) -> DataFrame:
    """n_matches, wins, avg_profit and avg_drawdown per query key."""
    win = (F.col("fwd_max_up") > F.abs(F.col("fwd_max_down"))).cast("long")
    return matches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.sum(win).alias("_wins"),
        F.avg("fwd_max_up").alias("avg_profit"),
        F.avg("fwd_max_down").alias("avg_drawdown"),
    )


def verdict_columns(p: SearchParams = SearchParams()) -> list:
    """win_rate, expectancy, avg_rr and signal from n_matches/_wins/averages."""
    n = F.col("n_matches")
    has = n > 0
    wr = F.when(has, F.col("_wins") / n)
    ap, ad = F.col("avg_profit"), F.col("avg_drawdown")
    expectancy = F.when(has, wr * ap + (F.lit(1.0) - wr) * ad)
    avg_rr = F.when(has, F.when(ad == 0, F.lit(0.0)).otherwise(F.abs(ap / F.when(ad != 0, ad))))
    signal = F.coalesce((wr > F.lit(p.min_win_rate)) & (expectancy > F.lit(p.min_expectancy)),
                        F.lit(False))
    return [wr.alias("win_rate"), expectancy.alias("expectancy"), avg_rr.alias("avg_rr"),
            signal.alias("signal")]


def verdicts(queries: DataFrame, matches: DataFrame, keys: list[str],
             p: SearchParams = SearchParams()) -> DataFrame:
    """One row per query (left join, so queries with no match stay)."""
    stats = match_statistics(matches, keys)
    joined = (queries.join(stats, keys, "left")
              .withColumn("n_matches", F.coalesce(F.col("n_matches"), F.lit(0)).cast("long")))
    return joined.select(*queries.columns, "n_matches", "avg_profit", "avg_drawdown",
                         *verdict_columns(p))
