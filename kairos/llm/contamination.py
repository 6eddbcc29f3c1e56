"""Benchmark decontamination: find benchmark passages in training documents.

Both sides become words: letters A-Z in lower case, split at every ASCII
character that is neither letter nor digit. A benchmark item gives every window
of ``WINDOW`` consecutive words (a shorter item is one window). Each place of a
document is looked up in a hash set of the windows' first words, which travels
with the plan; the few places that pass are verified by an equality join on the
whole window. A document is contaminated when a twentieth or more of its words
lie in occurrences.

The hash set is bounded: beyond ``SET_SIZE`` entries the benchmark is looked up
in several passes, each with a bounded part of it. Everything is DataFrame
code. Documents are told apart by a digest of their text, so copies are
verified once.

Defined results: null and wordless texts have no words and are clean; null and
wordless items have no windows; an item without an id still marks words but is
not counted as an item; repeated items count once; an empty benchmark leaves
every document clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.tables import ASCII_LOWER, ASCII_UPPER, materialize, read_corpus

WINDOW = 13
LEAD = 4
SET_SIZE = 200_000
#: Contaminated from this share of words on: one in so many.
ONE_WORD_IN = 20


def _words(text: str = "text"):
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ASCII_UPPER, ASCII_LOWER)
    return F.array_remove(F.split(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per distinct window: its words, their number, and the items that have it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words().alias("w"))
    size = f"least(size(w), {WINDOW})"
    return (items.filter(F.size("w") > 0)
            .select("item_id", F.expr(size).alias("n_window"), F.explode(F.expr(
                f"transform(sequence(1, size(w) - {size} + 1), i -> array_join(slice(w, i, {size}), ' '))"
            )).alias("window"))
            .groupBy("window", "n_window").agg(F.collect_set("item_id").alias("items")))


def _candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document: text digest, number of words, and places that may start a window."""
    columns = [c for c in docs.columns if c != "text"]
    rows = docs.select(*columns, F.md5(F.coalesce(F.col("text"), F.lit(""))).alias("_key"), _words().alias("_w"))
    # Windows shorter than LEAD have a set of their own; NULL words don't change a hash.
    leads = materialize(
        windows.select(F.least("n_window", F.lit(LEAD)).alias("n"), F.split("window", " ").alias("w"))
        .select("n", F.xxhash64(*[F.get("w", F.lit(i)) for i in range(LEAD)]).alias("h")).distinct(), "leads")
    lengths = sorted(r[0] for r in windows.select("n_window").distinct().collect())
    parts = max(1, -(-leads.count() // SET_SIZE))
    found = []
    for part in range(parts):
        known: dict[int, list[int]] = {}
        for n, h in leads.filter(F.pmod("h", F.lit(parts)) == part).collect():
            known.setdefault(n, []).append(h)
        for n, hashes in sorted(known.items()):
            following = "".join(f", get(_w, i + {k})" for k in range(1, n))
            sizes = ", ".join(str(x) for x in lengths if min(x, LEAD) == n)
            found.append(f"""
              flatten(transform(filter(transform(_w, (x, i) ->
                  IF(xxhash64(x{following}) IN ({', '.join(map(str, hashes))}), i, -1)), i -> i >= 0),
                i -> transform(array({sizes}), n -> struct(i AS place, n AS n_window,
                                                       array_join(slice(_w, i + 1, n), ' ') AS window))))""")
    places = f"concat({', '.join(found)})" if found else \
        "CAST(array() AS array<struct<place: int, n_window: int, window: string>>)"
    return rows.select(*columns, "_key", F.size("_w").cast("long").alias("n_words"), F.expr(places).alias("_places"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without text, with ``_key`` (text digest), ``n_words``, ``n_hit``,
    ``items`` (sorted ids), ``spans`` (word ranges, end exclusive) and ``contaminated``."""
    windows = materialize(benchmark_windows(benchmark), "benchmark_windows")
    rows = materialize(_candidates(docs, windows), "window_places")
    places = (rows.filter(F.size("_places") > 0).select("_key", "_places").dropDuplicates(["_key"])
              .select("_key", F.explode("_places").alias("p")).select("_key", "p.*"))
    hits = places.join(windows, ["window", "n_window"]).groupBy("_key").agg(
        F.sort_array(F.collect_set(F.struct("place", (F.col("place") + F.col("n_window")).alias("stop")))).alias("_hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Overlapping occurrences, in ascending order, merge into disjoint spans.
    spans = F.expr("""
      aggregate(_hits, CAST(array() AS array<struct<start: int, stop: int>>), (a, h) ->
        IF(size(a) > 0 AND h.place <= element_at(a, -1).stop,
           concat(slice(a, 1, size(a) - 1), array(struct(
             element_at(a, -1).start AS start, greatest(element_at(a, -1).stop, h.stop) AS stop))),
           concat(a, array(struct(h.place AS start, h.stop AS stop)))))""")
    hits = hits.select("_key", "items", spans.alias("spans"))
    n_hit = F.expr("coalesce(aggregate(spans, 0L, (a, s) -> a + s.stop - s.start), 0L)")
    return (rows.drop("_places").join(hits, "_key", "left").withColumn("n_hit", n_hit)
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_WORD_IN * F.col("n_hit") >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not contaminated."""
    found = find_benchmark_text(docs.select("text"), benchmark)
    bad = materialize(found.filter("contaminated").select("_key").distinct(), "contaminated")
    key = F.md5(F.coalesce(F.col("text"), F.lit("")))
    return docs.join(bad, key == bad["_key"], "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words occur in benchmark passages, and of which items."""
    found = find_benchmark_text(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                                read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
