"""Answering stored analog requests.

A request names a symbol as typed, a time (NULL: now) and a neighbour
count (NULL: the default). The bar a request asks about is found with an
as-of join written as an equi-join on (symbol, time slot), so no request is
ever paired with every bar and a much-requested symbol is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.operators.verdict import verdicts
from kairos.params import SearchParams
from kairos.plans.stages import library_rows, shared_features
from kairos.plans.search import regime_matches
from kairos.session import apply_job_conf
from kairos.sources.tables import read_candles, read_table


def normalized_symbol(col: str = "symbol") -> F.Column:
    """Typed symbol without surrounding white space, upper case; inner spaces kept."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def request_symbol_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's symbol resolved to a listed instrument, and repeat detection."""
    apply_job_conf(spark)
    req = read_table(spark, data_dir, "analog_requests").withColumn("_norm", normalized_symbol())
    inst = read_table(spark, data_dir, "instruments").select(
        F.col("symbol").alias("_norm"), F.col("symbol").alias("resolved"))
    # The first of equal requests comes from an aggregate: a default request may be repeated very often.
    first = req.groupBy("_norm", "as_of", "k").agg(F.min(F.struct("requested_at", "request_id")).alias("_first")).select(
        F.col("_norm").alias("_n"), F.col("as_of").alias("_a"), F.col("k").alias("_k"), "_first")
    same = (F.col("_norm") == F.col("_n")) & F.col("as_of").eqNullSafe(F.col("_a")) & F.col("k").eqNullSafe(F.col("_k"))
    return (req.join(inst, "_norm", "left").join(first, same)
            .withColumn("is_repeat", F.col("request_id") != F.col("_first.request_id"))
            .select("request_id", F.col("symbol").alias("typed"), "resolved", "is_repeat"))


def asof_bars(requests: DataFrame, bar_rows: DataFrame, slot_seconds: int = 4 * 3600) -> DataFrame:
    """Attach to each request the newest bar of its symbol closed by ``as_of``.

    requests: request_id, symbol, as_of (NULL: newest). bar_rows: symbol,
    close_time and any bar columns, packed into the ``bar`` struct.

    Written as an equi-join, so a symbol holding a large share of the
    requests spreads over many tasks (and adaptive skew handling can split
    it further) instead of sorting them all in one window partition. Each
    bar is valid from its close until the next bar's close; that interval
    is cut into time slots of ``slot_seconds``, and a request joins the
    bars covering its slot, keeping the one whose interval holds its time.
    A request past the newest close (or with no ``as_of``) takes the newest bar
    of its symbol, from a table with one row per symbol. Only the bar series is windowed per symbol, and it is
    bounded by the time span over the bar width.
    """
    bar_cols = [c for c in bar_rows.columns if c not in ("symbol", "close_time")]
    w = Window.partitionBy("symbol").orderBy("close_time")

    def slot(c: F.Column) -> F.Column:
        return F.floor(F.unix_seconds(c) / F.lit(float(slot_seconds)))

    valid = (bar_rows.select("symbol", "close_time", F.struct(*bar_cols).alias("bar"))
             .withColumn("_until", F.lead("close_time").over(w)))
    cover = (valid.withColumn("_slot", F.explode(F.sequence(
                slot(F.col("close_time")), slot(F.coalesce(F.col("_until"), F.col("close_time"))))))
             .select(F.col("symbol").alias("_c_symbol"), F.col("_slot").alias("_c_slot"),
                     F.col("close_time").alias("_from"), "_until", "bar"))
    newest = bar_rows.groupBy("symbol").agg(F.max("close_time").alias("_newest"), F.max_by(F.struct(*bar_cols), "close_time").alias("bar"))
    known = requests.select("request_id", "symbol", "as_of").join(newest, "symbol", "left")
    past = F.col("as_of") < F.col("_newest")
    placed = known.filter(past).drop("bar").withColumn("_slot", slot(F.col("as_of")))
    on = ((F.col("symbol") == F.col("_c_symbol")) & (F.col("_slot") == F.col("_c_slot"))
          & (F.col("_from") <= F.col("as_of"))
          & (F.col("_until").isNull() | (F.col("as_of") < F.col("_until"))))
    return placed.join(cover, on, "left").select("request_id", "bar").unionByName(
        known.filter(F.coalesce(~past, F.lit(True))).select("request_id", "bar"))


def request_signal_scan(spark: SparkSession, data_dir: str, p: SearchParams = SearchParams()) -> DataFrame:
    """The verdict for every stored request at its symbol, time and k."""
    apply_job_conf(spark)
    f = shared_features(spark, data_dir)
    req = (read_table(spark, data_dir, "analog_requests")
           .select("request_id", normalized_symbol().alias("symbol"), "as_of",
                   F.coalesce(F.col("k"), F.lit(p.k)).alias("k")))
    known = read_candles(spark, data_dir).select("symbol").distinct().withColumn("_known", F.lit(True))
    req = req.join(known, "symbol", "left")
    bar_rows = (f.filter(F.col("has_features"))
                .select("symbol", (F.col("ts") + F.expr("INTERVAL 4 HOURS")).alias("close_time"),
                        F.col("ts").alias("query_ts"), F.col("bar_idx").alias("q_bar_idx"),
                        F.col("svec").alias("qvec"), "regime"))
    placed = asof_bars(req.select("request_id", "symbol", "as_of"), bar_rows)
    answered = (req.join(placed, "request_id", "left")
                .select("request_id", F.when(F.col("_known"), F.col("symbol")).alias("symbol"), "k",
                        F.col("bar.query_ts").alias("query_ts"), F.col("bar.q_bar_idx").alias("q_bar_idx"),
                        F.col("bar.qvec").alias("qvec"), F.col("bar.regime").alias("regime")))
    # One search per bar with the greatest k asked of it answers every smaller one.
    bar, keys = ["symbol", "regime", "query_ts"], ["symbol", "regime", "query_ts", "k"]
    found = answered.filter(F.col("query_ts").isNotNull())
    queries = found.groupBy(*bar).agg(F.max("k").alias("k"), F.first("q_bar_idx").alias("q_bar_idx"), F.first("qvec").alias("qvec"))
    asked = found.select(*keys).distinct()
    matches = asked.join(regime_matches(queries, library_rows(f), p), bar).filter(F.col("rank") <= F.col("k"))
    v = verdicts(asked, matches, keys, p)
    out = answered.join(v, keys, "left")
    return out.select("request_id", "symbol", "query_ts", "regime",
                      F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches"),
                      "win_rate", "expectancy", "avg_rr",
                      F.coalesce(F.col("signal"), F.lit(False)).alias("signal"))


BAR_SECONDS = 4 * 3600


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the bar answering each request is.

    The point in time of a request is its ``as_of``, or ``requested_at``
    when it asks for the newest data. The answering bar is placed as in
    ``request_signal_scan``. ``lag_seconds`` runs from the bar's close to
    that point; ``bars_behind`` counts whole bars in it, so an answer at
    least one bar behind is ``stale`` (missing candles or incomplete
    features). ``after_request`` marks answers whose bar closed only after
    the request was made, i.e. data the requester could not have had.
    """
    apply_job_conf(spark)
    f = shared_features(spark, data_dir)
    req = (read_table(spark, data_dir, "analog_requests")
           .select("request_id", normalized_symbol().alias("symbol"), "as_of", "requested_at"))
    known = read_candles(spark, data_dir).select("symbol").distinct().withColumn("_known", F.lit(True))
    bar_rows = (f.filter(F.col("has_features"))
                .select("symbol", (F.col("ts") + F.expr("INTERVAL 4 HOURS")).alias("close_time"),
                        F.col("ts").alias("query_ts")))
    placed = asof_bars(req.select("request_id", "symbol", "as_of"), bar_rows)
    point = F.coalesce(F.col("as_of"), F.col("requested_at"))
    bar_close = F.col("query_ts") + F.expr("INTERVAL 4 HOURS")
    lag = F.unix_seconds(point) - F.unix_seconds(bar_close)
    return (req.join(known, "symbol", "left").join(placed, "request_id", "left")
            .select("request_id", F.when(F.col("_known"), F.col("symbol")).alias("symbol"),
                    "requested_at", "as_of", F.col("bar.query_ts").alias("query_ts"))
            .withColumn("bar_close", bar_close)
            .withColumn("lag_seconds", lag)
            .withColumn("bars_behind", F.floor(F.col("lag_seconds") / F.lit(float(BAR_SECONDS))))
            .withColumn("stale", F.col("bars_behind") >= 1)
            .withColumn("after_request", F.col("bar_close") > F.col("requested_at")))
