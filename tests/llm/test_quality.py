import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kairos.llm import quality

TEXTS = [None, "", "\n\n", "a b c a b c\na b c a b c", "x\nx\n \n\nx y", "# $ a|b\t\x0bb\x85c é🎉", "one two three " * 30_000,
         " ".join(f"w{i % 90}" for i in range(200)), "same same same same", "a b", "tail  \r\n tail\n"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    places = {}
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    for r in quality.with_statistics(docs).collect():
        q = r._q
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == brute_force(r.text)
        assert q.base_failed == (q.n_words < 50 or 100 * q.n_repeat_words > 50 * q.n_words)
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_inverse(spark):
    a = np.random.default_rng(3).normal(size=(9, 4))
    cov = a.T @ a
    row = spark.createDataFrame([(cov.flatten().tolist(),)], "_c array<double>").withColumn(
        "_det", F.expr(quality._determinant([*range(4)], [*range(4)], 4))).select("_det", F.expr(quality._inverse(4))).first()
    assert row[0] == pytest.approx(np.linalg.det(cov))
    assert row[1] == pytest.approx(np.linalg.inv(cov).flatten().tolist())


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    good = [" ".join(word() for _ in range(rng.randint(80, 300))) for _ in range(300)]
    bad = [" ".join(word() + "###$$$" for _ in range(150)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(good + bad)],
                                 "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == set(range(300))


def test_copies_of_a_bad_page_are_no_majority(spark):
    # A third of the source is one page strewn with symbols, made up for the test.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    good = [" ".join(word() for _ in range(rng.randint(80, 300))) for _ in range(200)]
    bad = [" ".join(word() + "###$$$" for _ in range(150))] * 100
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(good + bad)],
                                 "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == set(range(200))


def test_small_sources_are_judged(spark):
    # Sources of ten documents, one of them strewn with symbols; "fr" has too few documents for an estimate of its own.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    rows = []
    for source in range(12):
        for k in range(10):
            text = " ".join(word() + ("###$$$" if k == 9 else "") for _ in range(rng.randint(80, 300)))
            rows.append((10 * source + k, text, "fr" if source > 9 else "en", f"s{source}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == {i for i in range(120) if i % 10 < 9}
    few = docs.filter("lang = 'fr'")
    assert {r.doc_id for r in quality.keep_good_documents(few).collect()} == {i for i in range(100, 120) if i % 10 < 9}


def test_query(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = quality.document_quality(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert got.filter("kept IS NULL").count() == 0
