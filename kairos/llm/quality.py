"""Quality rules: text statistics judged by robust multivariate outlier detection.

A document's statistics (symbols, repeated lines, repeated phrases, word
lengths, size) become a vector of four transformed values. For each language
and source a minimum-covariance-determinant estimate describes the bulk of the
documents: starting from the coordinate medians and median deviations, each
concentration step keeps the half of the documents nearest to the current estimate
and takes their mean and covariance. So the estimate withstands a source of which
a third or more is junk. Documents far from it (Mahalanobis distance) are
rejected, as are those that break one of two fixed rules. Groups under
``MIN_GROUP`` documents are judged by the estimate of their language, and those of
languages under it by the estimate over all documents.

Everything is DataFrame code. Groups meet only in partial aggregates, so a
source that holds a third of all rows costs no single task more than others.

Defined results: null text counts as no words; null language or source is a
group of its own; repeated rows are judged alike; an empty table gives an empty
result.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.tables import materialize, read_corpus

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CORE_SHARE = 0.5
STEPS = 3
MIN_GROUP = 40
#: Least spread assumed in each direction: differences below it are never remarkable.
FLOORS = (0.5, 0.1, 0.1, 0.2)
#: Standard deviation of a normal variable whose median absolute deviation is one.
DEVIATION = 1.4826
#: Median and 1 - 3e-12 quantile of a chi-square variable with four degrees of freedom.
MEDIAN_D2 = 3.357
REJECT_D2 = 60.0


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the text statistics and ``base_failed`` added in a struct column ``_q``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))
    df = docs.withColumns({
        "_words": F.array_remove(F.split(text, "[ \\x09-\\x0D]+"), ""),
        "_lines": lines,
    })
    # Three-word windows as hashes; windows that would pass the end are cut off.
    df = df.withColumn("_grams", F.expr(
        "slice(transform(_words, (x, i) -> xxhash64(x, get(_words, i + 1), get(_words, i + 2))),"
        " 1, greatest(size(_words) - 2, 0))"))
    # Most texts repeat no window and need no sorting.
    df = df.withColumn("_sorted", F.expr("IF(size(array_distinct(_grams)) = size(_grams), array(), sort_array(_grams))"))
    df = df.withColumn("_twice", F.expr(
        "array_distinct(filter(_sorted, (x, i) -> x <=> get(_sorted, i + 1)))"))
    df = df.withColumn("_starts", F.expr(REPEATED_STARTS))
    repeated = F.expr(
        "aggregate(transform(_starts, (x, i) -> least(3, coalesce(get(_starts, i + 1) - x, 3))),"
        " 0L, (a, b) -> a + b)")
    n = F.size("_words").cast("long")
    df = df.withColumn("_q", F.struct(
        n.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words")))
    df = df.withColumn("_q", F.col("_q").withField("base_failed", (F.col("_q.n_words") < MIN_WORDS) | (
        100 * F.col("_q.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("_q.n_words"))))
    return df.select(*docs.columns, "_q")


#: Ascending starts of the windows that occur twice or more. Few repeated windows are
#: looked up directly; for many, sorting (window, place) pairs keeps the cost near linear.
REPEATED_STARTS = """
CASE WHEN size(_twice) = 0 THEN array()
     WHEN size(_twice) <= 40 THEN
       filter(transform(_grams, (x, i) -> IF(array_contains(_twice, x), i, -1)), i -> i >= 0)
     ELSE transform(array(sort_array(transform(_grams, (x, i) -> struct(x AS g, i AS i)))), s ->
       sort_array(transform(filter(s, (p, k) ->
           coalesce(p.g = get(s, k - 1).g, false) OR coalesce(p.g = get(s, k + 1).g, false)),
         p -> p.i)))[0]
END"""


def _vector() -> list[Column]:
    """The transformed statistics, roughly symmetric among ordinary documents."""
    n = F.greatest(F.col("_q.n_words"), F.lit(1)).cast("double")
    return [F.col("_q.word_chars") / n,
            F.log1p(10 * F.col("_q.n_symbols") / n),
            F.log1p(F.col("_q.n_dup_lines").cast("double")) / F.log1p(n),
            F.sqrt(F.col("_q.n_repeat_words") / n)]


def _grouped(df: DataFrame) -> DataFrame:
    """Null-free group keys, so that null languages and sources join as groups of their own."""
    keys = {f"_g{i}": F.to_json(F.struct(F.col(c))) for i, c in enumerate(GROUP)}
    return df.withColumns(keys | {f"_x{i}": x for i, x in enumerate(_vector())})


def _distance2(p: int) -> Column:
    """Squared Mahalanobis distance to the centre ``_m`` under the inverse covariances ``_w``, row by row."""
    apart = [F.col(f"_x{i}") - F.col("_m")[i] for i in range(p)]
    return sum((F.col("_w")[p * i + j] * apart[i] * apart[j] for i in range(p) for j in range(p)), F.lit(0.0))


def _determinant(rows: list[int], columns: list[int], p: int) -> str:
    """SQL for the determinant of some rows and columns of the matrix in array ``_c``."""
    terms = []
    for order in permutations(range(len(rows))):
        odd = sum(a > b for a, b in combinations(order, 2)) % 2
        terms.append(("-" if odd else "+") + " * ".join(f"_c[{p * r + columns[k]}]" for r, k in zip(rows, order)))
    return f"({' '.join(terms)})"


def _inverse(p: int) -> str:
    """SQL for the inverse of the symmetric matrix in array ``_c``, by cofactors over the determinant ``_det``."""
    rest = lambda i: [k for k in range(p) if k != i]
    return "array(" + ", ".join(f"{'-' if (i + j) % 2 else ''}{_determinant(rest(i), rest(j), p)} / _det"
                                for i in range(p) for j in range(p)) + ")"


def _scopes(grouped: DataFrame) -> DataFrame:
    """Per language and source: the ``_scope`` whose estimate judges it, and all ``_scopes`` it takes part in.

    A scope is the group itself, its language or, as an empty string, all documents.
    """
    groups = materialize(grouped.groupBy("_g0", "_g1").agg(F.count_if(~F.col("_q.base_failed")).alias("_n")), "groups")
    languages = materialize(groups.groupBy("_g0").agg(F.sum("_n").alias("_all"), F.min("_n").alias("_least")), "languages")
    own, language = F.col("_n") >= MIN_GROUP, F.col("_all") >= MIN_GROUP
    name = F.concat("_g0", "_g1")
    everything = F.lit(not languages.filter(~language).isEmpty())
    return materialize(groups.join(languages, "_g0").select(
        "_g0", "_g1", F.when(own, name).when(language, F.col("_g0")).otherwise("").alias("_scope"),
        F.array_compact(F.array(F.when(own, name), F.when(language & (F.col("_least") < MIN_GROUP), F.col("_g0")),
                                F.when(everything, ""))).alias("_scopes")), "scopes")


def fit_outlier_model(stats: DataFrame) -> DataFrame:
    """One row per language and source: centre, inverse covariances and distance scale.

    ``stats`` needs the columns of :func:`with_statistics` and is read several
    times, so pass a written table. Documents that break a fixed rule don't take part.
    """
    p = len(FLOORS)
    keys = ["_scope"]
    grouped = _grouped(stats)
    scopes = _scopes(grouped)
    rows = materialize(grouped.filter(~F.col("_q.base_failed")).join(scopes.drop("_scope"), ["_g0", "_g1"]).select(
        F.explode("_scopes").alias("_scope"), *[f"_x{i}" for i in range(p)]), "vectors")
    medians = materialize(rows.groupBy(*keys).agg(F.array(*[
        F.percentile_approx(f"_x{i}", 0.5, 1000) for i in range(p)]).alias("_m")), "medians")
    model = rows.join(medians, keys).groupBy(*keys).agg(F.first("_m").alias("_m"), F.array(*[
        F.pow(DEVIATION * F.percentile_approx(F.abs(F.col(f"_x{i}") - F.col("_m")[i]), 0.5, 1000) + FLOORS[i], F.lit(-2))
        if i == j else F.lit(0.0) for i in range(p) for j in range(p)]).alias("_w"))
    for _ in range(STEPS):
        model = materialize(model, "outlier_model")
        near = rows.join(model, keys).withColumn("_d2", _distance2(p))
        cut = near.groupBy(*keys).agg(F.percentile_approx("_d2", CORE_SHARE, 1000).alias("_cut"))
        core = near.join(materialize(cut, "core_radius"), keys).filter(F.col("_d2") <= F.col("_cut"))
        moments = core.groupBy(*keys).agg(
            F.array(*[F.avg(f"_x{i}") for i in range(p)]).alias("_m"),
            F.array(*[F.covar_pop(f"_x{i}", f"_x{j}") + (FLOORS[i] ** 2 if i == j else 0.0)
                      for i in range(p) for j in range(p)]).alias("_c"))
        moments = moments.withColumn("_det", F.expr(_determinant([*range(p)], [*range(p)], p)))
        model = moments.select(*keys, "_m", F.expr(_inverse(p)).alias("_w"))
    model = materialize(model, "outlier_model")
    # The core understates the spread: scale distances so that their median is the expected one.
    scale = rows.join(model, keys).groupBy(*keys).agg(
        F.percentile_approx(_distance2(p), 0.5, 1000).alias("_median"))
    model = model.join(scale, keys).withColumn("_scale", F.least(F.lit(1.0), MEDIAN_D2 / F.greatest("_median", F.lit(1e-9))))
    return materialize(scopes.drop("_scopes").join(model, keys).drop(*keys), "outlier_model")


def judge(stats: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``distance2`` (null if no document passes the fixed rules) and ``kept`` to rows with statistics."""
    joined = _grouped(stats).join(model, ["_g0", "_g1"], "left")
    distance = _distance2(len(FLOORS)) * F.col("_scale")
    return joined.withColumn("_q", F.col("_q").withField("distance2", distance)).withColumn(
        "_q", F.col("_q").withField("kept", ~F.col("_q.base_failed") & (
            F.coalesce(F.col("_q.distance2"), F.lit(0.0)) <= REJECT_D2))).select(*stats.columns)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns.

    The statistics are written next to the texts: filters on stored columns stay
    short, while a filter on the expressions themselves would be expanded to all
    they are made of.
    """
    stats = materialize(with_statistics(docs), "statistics")
    judged = judge(stats, fit_outlier_model(stats.select(*GROUP, "_q")))
    return judged.filter(F.col("_q.kept")).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its statistics, whether a fixed rule fails it, and whether it is kept."""
    docs = read_corpus(spark, data_dir, "documents")
    stats = materialize(with_statistics(docs).select("doc_id", *GROUP, "_q"), "statistics")
    q = judge(stats, fit_outlier_model(stats))
    return q.select("doc_id", *[f"_q.{c}" for c in STATISTICS], "_q.base_failed", "_q.kept", "_q.distance2")
