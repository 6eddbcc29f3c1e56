import os

from pyspark.sql import functions as F

from kairos.llm import weak_labels


def test_label_model_weighs_labellers_by_accuracy():
    # Of two heuristics, reviewers confirm only the first; most documents have no review.
    patterns = [((1, 0, None), 50), ((1, 1, 1), 20), ((0, 0, 0), 200), ((0, 0, None), 200), ((0, 1, None), 90), ((0, 1, 0), 90)]
    posterior = weak_labels.fit_label_model(patterns)
    assert posterior[(1, 0, None)] > 0.9 and posterior[(0, 1, None)] < 0.5
    assert posterior[(0, 0, None)] < 0.1 and posterior[(0, 1, 0)] < 0.1
    assert weak_labels.fit_label_model([]) == {}


def test_accuracy_on_documents_without_review(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("bad", (F.col("quality") == 0) | (F.col("toxic") == 1))
    held_out = F.col("doc_id") % 2 == 1
    model = weak_labels.fit_quality_model(docs, labels.filter(~held_out))
    got = weak_labels.score_documents(docs, model).join(labels.filter(held_out), "doc_id").collect()
    toxic = [r.kept for r in got if r.toxic]
    clean = [r.kept for r in got if not r.bad]
    assert sum(toxic) <= 0.05 * len(toxic)
    assert sum(clean) >= 0.95 * len(clean)


def test_odd_rows(spark):
    reviews = spark.createDataFrame([(None, True), (1, False), (1, True)], "doc_id long, bad boolean")
    rows = [(1, None, "a"), (1, "", "a"), (None, "some words here", "a"), (2, "word " * 100_000, "a"), (2, "word " * 100_000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string")
    got = weak_labels.score_documents(docs, weak_labels.fit_quality_model(docs, reviews))
    assert got.count() == len(rows) and got.filter("kept IS NULL").count() == 0
    empty = docs.limit(0)
    assert weak_labels.score_documents(empty, weak_labels.fit_quality_model(empty, reviews)).count() == 0
