"""All stages on a small corpus. Its texts, and the personal data in them, are made up for this test."""

import random

import pytest

import corpus_pipeline
from kairos.llm.tables import materialize


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}{c}" for a in ("ba", "ke", "mi", "to") for b in ("na", "re", "ti", "lo") for c in ("s", "n", "", "ra")]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."
    paragraphs = lambda n: "\n".join(prose(40) for _ in range(n))
    passage = prose(60)
    texts = {i: paragraphs(rng.randint(3, 8)) for i in range(80)}
    texts[80] = texts[3]
    texts[81] = texts[4] + " " + prose(1)
    texts[82] = passage + "\n" + prose(40)
    texts[83] = "#" * 300
    texts[84] = texts[84 - 40] + "\nWrite to somebody@example.com today."
    texts[44] = paragraphs(4)
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()] + [(None, paragraphs(5), None, None, None), (85, None, "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_decisions_of_every_stage_take_effect(spark, corpus):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus), "tested_stage")
        assert docs.columns == columns, name
        left.append({row.doc_id: row.text for row in docs.collect()})
    quality, distinct, clean, private = left
    assert {83, 85}.isdisjoint(quality) and {0, 3, 80, 82, 84, None} <= quality.keys()
    assert 80 not in distinct and {3, 82, None} <= distinct.keys()
    assert distinct.keys() - clean.keys() == {82}
    assert private.keys() == clean.keys() and "somebody@" in clean[84] and "somebody@" not in private[84]
    pieces = corpus_pipeline.run(spark, corpus)
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == private.keys()


def test_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
