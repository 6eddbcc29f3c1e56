"""Judging the search by what followed its signals: over time, per parameter and per feature set.

All start from the gold rows as queries and read the matches of one search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.functions.expressions import series_window
from kairos.operators.knn import knn_join
from kairos.operators.verdict import verdicts
from kairos.operators.walk_forward import add_known_from, month_of, monthly_scalers
from kairos.params import FEATURES, SearchParams
from kairos.plans.search import VERDICT_COLUMNS, as_queries, backtest_verdicts, regime_matches
from kairos.plans.stages import gold_rows, library_rows, shared_features

OUTCOMES = ("fwd_max_up", "fwd_max_down")


def _own_outcomes(feature_df: DataFrame) -> DataFrame:
    return gold_rows(feature_df).select("symbol", F.col("ts").alias("query_ts"), *OUTCOMES)


def _followed(signal) -> list:
    """What followed the signal bars, by their own labels."""
    win = F.when(signal, (F.col("fwd_max_up") > F.abs("fwd_max_down")).cast("double"))
    return [F.count(F.when(signal, 1)).alias("n_signals"), F.avg(win).alias("realized_win_rate"),
            *[F.avg(F.when(signal, F.col(c))).alias(f"avg_{c}") for c in OUTCOMES]]


def walk_forward_verdicts(feature_df: DataFrame, p: SearchParams = SearchParams()) -> DataFrame:
    """Verdict of every gold row from the library and scaler known when its month began."""
    gold = gold_rows(add_known_from(feature_df))
    queries = (gold.withColumn("month", month_of(F.col("ts"))).join(monthly_scalers(gold), ["symbol", "month"])
               .select("symbol", F.col("ts").alias("query_ts"), "regime", "n_library", F.col("last_known").alias("q_bar_idx"),
                       F.when(F.col("n_library") > 0, F.col("vec")).alias("qvec"),
                       F.col("month").cast("string").alias("metric"), "mean", "scale"))
    library = gold.select("symbol", "regime", "ts", "bar_idx", "vec", *OUTCOMES)
    matches = knn_join(queries, library, k=p.k, part=("symbol", "regime"), embargo=0, payload=OUTCOMES,
                       query_chunk=p.query_chunk, library_chunk=p.library_chunk)
    return verdicts(queries.select("symbol", "query_ts", "regime", "n_library"), matches, ["symbol", "query_ts", "regime"], p)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every gold row with nothing learnt after its month began."""
    found = walk_forward_verdicts(shared_features(spark, data_dir))
    return found.select("symbol", "query_ts", "regime", "n_library", *VERDICT_COLUMNS[3:])


SWEPT_K = (10, 20, 50, 100, 200)
SWEPT_WIN_RATES = (0.55, 0.6, 0.65, 0.7)
SWEPT_EXPECTANCIES = (0.0, 0.01, 0.02)


def sweep(feature_df: DataFrame, ks=SWEPT_K, win_rates=SWEPT_WIN_RATES, expectancies=SWEPT_EXPECTANCIES,
          p: SearchParams = SearchParams()) -> DataFrame:
    """What followed the signals of every combination, from one search with the greatest k."""
    p = SearchParams(k=max(ks), embargo=p.embargo, query_chunk=p.query_chunk, library_chunk=p.library_chunk)
    key = ["symbol", "query_ts", "regime"]
    matches = regime_matches(as_queries(gold_rows(feature_df)), library_rows(feature_df), p)
    win = (F.col("fwd_max_up") > F.abs("fwd_max_down")).cast("double")
    within = lambda k, value: F.avg(F.when(F.col("rank") <= k, value))
    per_k = matches.groupBy(*key).agg(F.array(*[
        F.struct(F.lit(k).cast("int").alias("k"), within(k, win).alias("win_rate"), within(k, F.col("fwd_max_up")).alias("profit"),
                 within(k, F.col("fwd_max_down")).alias("drawdown")) for k in ks]).alias("by_k"))
    gates = F.array(*[F.struct(F.lit(float(w)).alias("min_win_rate"), F.lit(float(e)).alias("min_expectancy"))
                      for w in win_rates for e in expectancies])
    judged = (per_k.join(_own_outcomes(feature_df), ["symbol", "query_ts"]).select(*OUTCOMES, F.explode("by_k").alias("s"))
              .select(*OUTCOMES, "s.k", "s.win_rate", (F.col("s.win_rate") * F.col("s.profit")
                                                       + (1 - F.col("s.win_rate")) * F.col("s.drawdown")).alias("expectancy"))
              .select("*", F.explode(gates).alias("g")).select("*", "g.*"))
    signal = (F.col("win_rate") > F.col("min_win_rate")) & (F.col("expectancy") > F.col("min_expectancy"))
    names = ["k", "min_win_rate", "min_expectancy"]
    every = feature_df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(k).cast("int") for k in ks])).alias("k"), gates.alias("g")) \
        .select("k", F.explode("g").alias("g")).select("k", "g.*")
    return (every.join(judged.groupBy(*names).agg(*_followed(signal)), names, "left")
            .withColumn("n_signals", F.coalesce("n_signals", F.lit(0)).cast("long")))


def signal_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and what followed them for 60 combinations of neighbour count and thresholds."""
    return sweep(shared_features(spark, data_dir))


FEATURE_SETS = {
    "all": FEATURES,
    "trend_momentum": ("ema_trend", "price_vs_ema", "price_change_1", "price_change_5", "momentum_10", "momentum_20"),
    "oscillator_volatility": ("rsi_14", "volatility_change", "range_position"),
    "volume_structure": ("volume_change", "volume_trend", "higher_highs", "lower_lows", "pv_divergence"),
}


def compare_feature_sets(feature_df: DataFrame, feature_sets: dict[str, tuple[str, ...]], p: SearchParams = SearchParams()) -> DataFrame:
    """What followed the signals of searches by different features; ``feature_sets`` maps names to features.

    All searches share one pass over the vectors. Raises ValueError for an unknown feature or an empty set.
    """
    for name, chosen in feature_sets.items():
        if not chosen or set(chosen) - set(FEATURES):
            raise ValueError(f"feature set {name}: {sorted(set(chosen) - set(FEATURES)) or 'no feature'}")
    sets = F.array(*[F.struct(F.lit(name).alias("metric"), F.array(*[F.lit(FEATURES.index(f)) for f in sorted(set(chosen), key=FEATURES.index)])
                              .alias("dims")) for name, chosen in feature_sets.items()])
    queries = as_queries(gold_rows(feature_df)).withColumn("set", F.explode(sets)).select("*", "set.*").drop("set")
    matches = regime_matches(queries, library_rows(feature_df), p, qkeys=("query_ts", "metric"))
    judged = verdicts(queries.select("symbol", "query_ts", "regime", "metric"), matches, ["symbol", "query_ts", "regime", "metric"], p)
    every = feature_df.sparkSession.range(1).select(F.explode(sets).alias("s")).select(
        F.col("s.metric").alias("feature_set"), F.size("s.dims").cast("long").alias("n_features"))
    found = (judged.join(_own_outcomes(feature_df), ["symbol", "query_ts"]).groupBy(F.col("metric").alias("feature_set"))
             .agg(F.count(F.lit(1)).alias("n_bars"), *_followed(F.col("signal"))))
    return every.join(found, "feature_set", "left").fillna(0, ["n_bars", "n_signals"])


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest by all search features, and by those of trend, oscillators and volume alone."""
    return compare_feature_sets(shared_features(spark, data_dir), FEATURE_SETS)


def equity_curve(signals: DataFrame, bars: DataFrame, horizon: int = 12) -> DataFrame:
    """Outcome of every signal, their running sum and its fall from the highest sum so far, per symbol.

    Each signal buys at its bar's close and sells at the close ``horizon`` bars later, with equal stakes.
    """
    exits = bars.select("symbol", F.col("ts").alias("query_ts"), F.try_divide(
        F.lead("close", horizon).over(series_window()), F.col("close")).alias("gain"))
    order = Window.partitionBy("symbol").orderBy("query_ts")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (signals.join(exits, ["symbol", "query_ts"])
            .select("symbol", "query_ts", "regime", F.row_number().over(order).cast("long").alias("signal_no"), (F.col("gain") - 1).alias("outcome"))
            .withColumn("cumulative", F.sum("outcome").over(so_far))
            .withColumn("drawdown", F.greatest(F.max("cumulative").over(so_far), F.lit(0.0)) - F.col("cumulative")))


def backtest_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest's signals in bar order, each followed by a bet on a rise."""
    f = shared_features(spark, data_dir)
    return equity_curve(backtest_verdicts(f).filter("signal"), f)
