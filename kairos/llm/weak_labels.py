"""Quality classifier from weak labels.

Several heuristic labellers vote on each document, and so do human reviews where
there are any. One labeller looks for word stems that reviewers complain about,
which finds toxic words in any language. Expectation-maximisation estimates, without
trusting any of them, how accurate each labeller is, and from that how likely
every pattern of votes means a bad document. These posterior labels train a
linear scorer on hashed words, which then judges all documents, also those on
which the labellers are silent.

Votes are counted over all documents; there are at most 3^n patterns of n
labellers. The scorer is fitted to a sample of about ``SAMPLE`` documents.

Defined results: a null text counts as empty, and texts without words get the
score of an average text; reviews without a doc_id are ignored and of several
for one document the worst counts; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.tables import materialize, read_corpus

#: Insults that mark a text as toxic.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: Labellers on ``text`` and its distinct lower-case words ``_words``: 1 for bad, 0 for fine.
LABELLERS = {
    "insults": f"IF(arrays_overlap(_words, array({', '.join(repr(w) for w in INSULTS)})), 1, 0)",
    "symbols": "IF(regexp_count(text, '[#*$%&|]') * 25 > length(text), 1, 0)",
    "exclaiming": "IF(regexp_count(text, '!!') * 50 > length(text), 1, 0)",
    "stuttering": "IF(text RLIKE '(?:^|\\\\s)(\\\\S++)(?: \\\\1){4}', 1, 0)",
    "shouting": "IF(regexp_count(text, '[A-Z]') * 2 > length(text), 1, 0)",
    "repetition": "IF(length(array_join(_words, ' ')) * 12 < length(text), 1, 0)",
}
REVIEWS = "reviews"

#: Stems are so many first letters of words; at most ``MAX_STEMS`` are listed.
STEMS = (6, 8)
MAX_STEMS = 2_000
#: A stem is listed if chance alone would make all its reviews bad with a log probability below this.
CHANCE = -8.0

#: About so many reviewed documents are searched for stems, and so many documents train the scorer.
SAMPLE = 20_000
BUCKETS = 1 << 18
EM_STEPS = 20
#: Share of fine and of bad documents that a labeller complains about: heuristics, and reviewers.
ASSUMED = (0.002, 0.25)
ASSUMED_REVIEWS = (0.01, 0.95)
KEPT_BELOW = 0.5


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with distinct lower-case ``_words`` and the ``_stems`` of longer ones."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x00-\x60\x7B-\x7F]+"))
    df = docs.withColumn("_words", F.array_remove(words, ""))
    return df.withColumn("_stems", F.array_distinct(F.concat(*[
        F.expr(f"transform(_words, w -> substr(w, 1, {n}))") for n in STEMS])))


def _hash_share(share: float) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(1.0, share) * (1 << 20)) + 1


def stems_of_bad_reviews(docs: DataFrame, reviews: DataFrame) -> list[str]:
    """Stems that occur in many documents reviewed as bad and in hardly any others."""
    total = reviews.agg(F.count("bad").alias("n"), F.avg(F.col("bad").cast("int")).alias("bad")).first()
    if not total.n or not 0 < total.bad < 1:
        return []
    sample = _worst(reviews).filter(_hash_share(SAMPLE / total.n))  # bounded, so it can be broadcast
    found = with_words(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    stems = found.select(F.explode("_stems").alias("stem"), F.col(f"_vote_{REVIEWS}").alias("bad")).groupBy("stem").agg(
        F.sum("bad").alias("bad"), F.count("*").alias("n"))
    listed = stems.filter((F.col("bad") * math.log(total.bad) < CHANCE) & (F.col("bad") >= 0.9 * F.col("n")))
    return [r.stem for r in listed.orderBy(F.desc("bad"), "stem").limit(MAX_STEMS).collect()]


def with_votes(docs: DataFrame, stems: list[str]) -> DataFrame:
    """``docs`` with its words and a column ``_vote_<name>`` for each labeller."""
    df = with_words(docs).withColumn("_vote_stems", F.arrays_overlap(
        "_stems", F.array(*map(F.lit, stems)).cast("array<string>")).cast("int"))
    return df.withColumns({f"_vote_{n}": F.expr(f"IF(text IS NULL, 0, {sql})") for n, sql in LABELLERS.items()})


def _worst(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("bad").cast("int")).alias(f"_vote_{REVIEWS}"))


def _with_reviews(votes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the vote of ``reviews`` (``doc_id``, ``bad``)."""
    return votes.join(_worst(reviews), "doc_id", "left")


def _patterns() -> list[str]:
    return [f"_vote_{n}" for n in ("stems", *LABELLERS, REVIEWS)]


def fit_label_model(patterns: list[tuple[tuple[int | None, ...], int]]) -> dict[tuple[int | None, ...], float]:
    """Probability of a bad document for each pattern of votes, given how often each occurs.

    A labeller is described by how often it says bad about bad and about fine
    documents; where it gives no vote, it has no say. In advance, heuristics
    are taken to miss most bad documents and to complain about few fine ones,
    reviewers (the last labeller) to be right nearly always. These assumptions
    weigh as much as a fiftieth and all of the documents.
    """
    posterior = {v: 0.9 if 1 in v else 0.1 for v, _ in patterns}  # at first, any complaint counts
    labellers = range(len(patterns[0][0]) if patterns else 0)
    total = sum(n for _, n in patterns)
    assumed = [(0.02 * total, ASSUMED)] * (len(labellers) - 1) + [(total, ASSUMED_REVIEWS)]
    for _ in range(EM_STEPS):
        weight = [1.0, 1.0]
        said = [[{1: n * x, 0: n * (1 - x)} for x in shares] for n, shares in assumed]
        for votes, n in patterns:
            for bad, share in enumerate((1 - posterior[votes], posterior[votes])):
                weight[bad] += n * share
                for k in labellers:
                    if votes[k] is not None:
                        said[k][bad][votes[k]] += n * share
        totals = [[sum(x.values()) for x in both] for both in said]
        for votes, _ in patterns:
            fine, bad = (math.log(weight[c]) + sum(math.log(said[k][c][votes[k]] / totals[k][c]) for k in labellers
                                              if votes[k] is not None) for c in (0, 1))
            posterior[votes] = 1 / (1 + math.exp(max(-500.0, min(500.0, fine - bad))))
    return posterior


def _with_tokens(votes: DataFrame) -> DataFrame:
    """Hashed features: the words, and what the labellers say about the text."""
    said = [F.when(F.col(f"_vote_{n}") == 1, F.lit(f"<{n}>")) for n in ("stems", *LABELLERS)]
    tokens = votes.withColumn("_tokens", F.concat("_words", F.array_compact(F.array(*said))))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_tokens", outputCol="_features").transform(tokens)


@dataclass
class QualityModel:
    """The listed stems and the linear scorer; without one (all documents alike) nothing is bad."""

    stems: list[str]
    scorer: LogisticRegressionModel | None


def fit_quality_model(docs: DataFrame, reviews: DataFrame) -> QualityModel:
    """Label the documents by their votes and fit the linear scorer."""
    spark = docs.sparkSession
    columns = _patterns()
    stems = stems_of_bad_reviews(docs, reviews)
    votes = _with_reviews(with_votes(docs.select("doc_id", "text"), stems).drop("text", "_words", "_stems"), reviews)
    counts = votes.groupBy(*columns).count().collect()
    posterior = fit_label_model(sorted(((tuple(r[c] for c in columns), r["count"]) for r in counts), key=str))
    if not posterior:
        return QualityModel(stems, None)
    labels = spark.createDataFrame([(*v, p) for v, p in posterior.items()],
                                   ", ".join(f"{c} int" for c in columns) + ", _bad double")
    part = docs.select("doc_id", "text").filter(_hash_share(SAMPLE / sum(r["count"] for r in counts)))
    found = _with_reviews(with_votes(part, stems), reviews).alias("v").join(
        F.broadcast(labels.alias("l")), [F.col(f"v.{c}").eqNullSafe(F.col(f"l.{c}")) for c in columns]).select("v.*", "_bad")
    # Each document counts for both classes, by its posterior.
    classes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("_bad").alias("weight")),
                                F.struct(F.lit(0.0).alias("label"), (1 - F.col("_bad")).alias("weight"))))
    training = materialize(_with_tokens(found).select("_features", classes.alias("c")).select("_features", "c.*")
                           .filter("weight > 0.01"), "scorer_training")
    if training.select("label").distinct().count() < 2:
        return QualityModel(stems, None)
    return QualityModel(stems, LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", maxIter=30, regParam=1e-3,
                              standardization=False, aggregationDepth=2).fit(training))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``bad_score`` (0 to 1) and ``kept``."""
    votes = with_votes(docs, model.stems)
    if model.scorer is None:
        scored = votes.withColumn("bad_score", F.lit(0.0))
    else:
        model.scorer.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
        scored = model.scorer.transform(_with_tokens(votes)).withColumn("bad_score", vector_to_array("_probability")[1])
    return scored.select(*docs.columns, "bad_score", (F.col("bad_score") < KEPT_BELOW).alias("kept"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is bad (junk or toxic), and whether it is kept."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    reviews = read_corpus(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return score_documents(docs, fit_quality_model(docs, reviews)).drop("text")
