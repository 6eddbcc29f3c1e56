"""Analog search and verdict queries.

Queries are bars with all fourteen search features, scaled with their
symbol's scaler; the library is the scaled gold rows. Matching is exact
(see ``kairos.operators.knn``) and outcome columns ride along with the
library rows, so no lookup join follows the search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import series_window, squared_l2
from kairos.operators.cells import approximate_knn_join, build_cells
from kairos.operators.knn import knn_join
from kairos.operators.verdict import verdicts
from kairos.params import SearchParams
from kairos.plans.stages import gold_rows, library_rows, shared_features

VERDICT_COLUMNS = ("symbol", "query_ts", "regime", "n_matches", "win_rate", "expectancy",
                   "avg_rr", "signal")
BAR_HOURS = 4


def as_queries(rows: DataFrame) -> DataFrame:
    return rows.select("symbol", "regime", F.col("ts").alias("query_ts"),
                       F.col("bar_idx").alias("q_bar_idx"), F.col("svec").alias("qvec"))


def newest_queries(feature_df: DataFrame, n: int = 1, as_of: dt.datetime | None = None) -> DataFrame:
    """Per symbol, the n newest bars with all search features (closed by ``as_of``)."""
    rows = feature_df.filter(F.col("has_features"))
    if as_of is not None:
        close_time = F.col("ts") + F.expr(f"INTERVAL {BAR_HOURS} HOURS")
        rows = rows.filter(close_time <= F.lit(as_of))
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return as_queries(rows.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n))


def regime_matches(queries: DataFrame, library: DataFrame, p: SearchParams = SearchParams(),
                   qkeys: tuple[str, ...] = ("query_ts",)) -> DataFrame:
    """k nearest earlier library rows in the query's own regime, with the embargo."""
    return knn_join(queries, library, k=p.k, part=("symbol", "regime"), embargo=p.embargo,
                    qkeys=qkeys, payload=("fwd_max_up", "fwd_max_down"),
                    query_chunk=p.query_chunk, library_chunk=p.library_chunk)


def verdict_table(queries: DataFrame, library: DataFrame, p: SearchParams = SearchParams()) -> DataFrame:
    matches = regime_matches(queries, library, p)
    keys = queries.select("symbol", "query_ts", "regime")
    return verdicts(keys, matches, ["symbol", "query_ts", "regime"], p)


def _registered(spark: SparkSession, data_dir: str):
    f = shared_features(spark, data_dir)
    return newest_queries(f, 100), library_rows(f)


def squared_l2_distance(spark, data_dir):
    """Distance from each symbol's newest state to every library vector of that symbol."""
    f = shared_features(spark, data_dir)
    q = newest_queries(f, 1).filter(F.col("qvec").isNotNull()).select("symbol", "query_ts", "qvec")
    lib = library_rows(f).select("symbol", "ts", "vec")
    return lib.join(q, "symbol").select("symbol", "query_ts", "ts",
                                        squared_l2(F.col("qvec"), F.col("vec")).alias("dist"))


def knn_search(spark, data_dir):
    """Exact 50 nearest library vectors to each symbol's newest state, both regimes."""
    f = shared_features(spark, data_dir)
    return knn_join(newest_queries(f, 1), library_rows(f), k=50, part=("symbol",),
                    embargo=None).select("symbol", "query_ts", "rank", "ts", "bar_idx",
                                         "similarity_score")


def regime_knn_join(spark, data_dir):
    """For each symbol's 100 newest bars, the 50 nearest earlier same-regime vectors."""
    q, lib = _registered(spark, data_dir)
    m = regime_matches(q, lib)
    return m.select("symbol", "query_ts", "regime", "rank", "ts", "bar_idx", "similarity_score")


def top_k_matches(spark, data_dir):
    """The 10 nearest earlier vectors of each registered query, regardless of regime."""
    q, lib = _registered(spark, data_dir)
    m = knn_join(q.drop("regime"), lib, k=10, part=("symbol",), embargo=12)
    return m.select("symbol", "query_ts", "rank", "ts", "similarity_score")


def outcome_lookup(spark, data_dir):
    """Each match of the registered queries with its own bar's outcome, joined by key."""
    f = shared_features(spark, data_dir)
    q, lib = newest_queries(f, 100), library_rows(f)
    m = regime_matches(q, lib).select("symbol", "query_ts", "rank", "ts", "similarity_score")
    outcomes = gold_rows(f).select("symbol", "ts", "close", "fwd_max_up", "fwd_max_down")
    return m.join(outcomes, ["symbol", "ts"], "inner")


def approx_knn_search(spark, data_dir):
    """Most of the 50 nearest earlier same-regime vectors for each registered query, from the cells near it."""
    q, lib = _registered(spark, data_dir)
    m = approximate_knn_join(q, build_cells(lib), k=50, embargo=12)
    return m.select("symbol", "query_ts", "regime", "rank", "ts", "bar_idx", "similarity_score")


def _registered_verdicts(spark, data_dir):
    q, lib = _registered(spark, data_dir)
    return verdict_table(q, lib)


def win_rate(spark, data_dir):
    """Share of winning matches per registered query."""
    return _registered_verdicts(spark, data_dir).select("symbol", "query_ts", "n_matches", "win_rate")


def avg_excursions(spark, data_dir):
    """Mean best up and worst down move over each registered query's matches."""
    return _registered_verdicts(spark, data_dir).select("symbol", "query_ts", "avg_profit",
                                                        "avg_drawdown")


def expectancy(spark, data_dir):
    """Win-rate-weighted mix of mean profit and mean drawdown per registered query."""
    return _registered_verdicts(spark, data_dir).select("symbol", "query_ts", "expectancy")


def avg_rr(spark, data_dir):
    """Mean profit over mean drawdown (a ratio of means) per registered query."""
    return _registered_verdicts(spark, data_dir).select("symbol", "query_ts", "avg_rr")


def signal_gate(spark, data_dir):
    """Whether each registered query passes both thresholds; failing queries kept."""
    return _registered_verdicts(spark, data_dir).select("symbol", "query_ts", "signal")


def signal_cycle(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                 p: SearchParams = SearchParams()) -> DataFrame:
    """Verdict for each symbol's newest complete bar (closed by ``as_of`` if given)."""
    f = shared_features(spark, data_dir)
    return verdict_table(newest_queries(f, 1, as_of), library_rows(f), p).select(*VERDICT_COLUMNS)


def cross_symbol_verdicts(feature_df: DataFrame, p: SearchParams = SearchParams()) -> DataFrame:
    """Verdict for each symbol's newest complete bar from the past of all symbols.

    Library rows are dealt to chunks by time and symbol. A symbol has one row at most in the time of one bar,
    so chunks hold about ``library_chunk`` rows however many symbols there are. Rows count as known once
    their own symbol's bar ``embargo`` bars later has begun.
    """
    slot = lambda ts: F.floor(F.unix_seconds(ts) / (BAR_HOURS * 3600))
    known = feature_df.withColumn("known", F.lead("ts", p.embargo).over(series_window()))
    latest = newest_queries(feature_df, 1)
    n_symbols = max(latest.count(), 1)
    deal = lambda size: F.pmod(F.xxhash64("symbol"), F.lit(-(-n_symbols // size)))
    slots = max(p.library_chunk // n_symbols, 1)
    library = gold_rows(known).select(
        "regime", "ts", slot(F.col("known")).alias("bar_idx"), F.col("svec").alias("vec"), F.col("symbol").alias("match_symbol"), "fwd_max_up", "fwd_max_down",
        (F.floor(slot(F.col("ts")) / slots) * -(-n_symbols // p.library_chunk) + deal(p.library_chunk)).alias("_lc"))
    queries = latest.withColumn("q_bar_idx", slot(F.col("query_ts"))).withColumn("_qc", deal(p.query_chunk))
    matches = knn_join(queries, library, k=p.k, part=("regime",), embargo=0, qkeys=("symbol", "query_ts"),
                       payload=("match_symbol", "fwd_max_up", "fwd_max_down"), ties=("match_symbol",))
    key = ["symbol", "query_ts", "regime"]
    among = matches.groupBy(*key).agg(F.count_distinct("match_symbol").alias("n_symbols"))
    return (verdicts(latest.select(*key), matches, key, p).join(among, key, "left")
            .withColumn("n_symbols", F.coalesce("n_symbols", F.lit(0)).cast("long")))


def cross_symbol_signal(spark, data_dir):
    """The newest bar of each symbol against the past of all instruments."""
    found = cross_symbol_verdicts(shared_features(spark, data_dir))
    return found.select("symbol", "query_ts", "regime", "n_matches", "n_symbols", *VERDICT_COLUMNS[4:])


SIGNAL_AS_OF = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def signal_cycle_as_of(spark, data_dir):
    """The cycle as a scheduled run would have seen it on 2024-09-01 00:00 UTC."""
    return signal_cycle(spark, data_dir, as_of=SIGNAL_AS_OF)


def backtest_verdicts(feature_df: DataFrame, p: SearchParams = SearchParams()) -> DataFrame:
    queries = as_queries(gold_rows(feature_df))
    return verdict_table(queries, library_rows(feature_df), p)


def historical_signal_backtest(spark, data_dir):
    """Verdict for every gold row against bars whose outcomes were known by then."""
    return backtest_verdicts(shared_features(spark, data_dir)).select(*VERDICT_COLUMNS)


def signal_outcome_evaluation(spark, data_dir):
    """Backtest verdicts against what actually followed, per symbol, regime and signal."""
    f = shared_features(spark, data_dir)
    v = backtest_verdicts(f).select("symbol", "query_ts", "regime", "signal")
    own = gold_rows(f).select("symbol", F.col("ts").alias("query_ts"), "fwd_max_up", "fwd_max_down")
    win = (F.col("fwd_max_up") > F.abs(F.col("fwd_max_down"))).cast("double")
    return (v.join(own, ["symbol", "query_ts"]).groupBy("symbol", "regime", "signal")
            .agg(F.count(F.lit(1)).alias("n_bars"), F.avg(win).alias("realized_win_rate"),
                 F.avg("fwd_max_up").alias("avg_fwd_max_up"),
                 F.avg("fwd_max_down").alias("avg_fwd_max_down")))
