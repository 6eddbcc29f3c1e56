import random

import numpy as np
import pandas as pd

from kairos.llm import passages


def test_compact_windows_cover_every_passage():
    ranks = np.random.default_rng(2).permutation(200)
    windows = list(passages.compact_windows(ranks))
    for start in range(0, 150, 7):
        for stop in range(start + passages.LEAST, 200, 11):
            place = start + int(ranks[start:stop].argmin())
            assert sum(left <= start and stop - 1 <= right and p == place for left, p, right in windows) == 1


def test_planted_passages(spark):
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared, other = prose(51), prose(120)
    edited = other[:60] + ["changed"] + other[61:]
    texts = [prose(300) + shared + prose(100), shared + prose(30), prose(90) + other, edited + prose(10), prose(400), prose(200) + shared[:30],
             prose(60)]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(7, " ".join(texts[6]), "x"), (8, None, "x"), (9, "", "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.doc_id: r for r in passages.find_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if r.spans} == {0, 1, 2, 3, 6, 7}
    assert got[0].partners == [1] and got[3].partners == [2]
    assert (got[0].spans[0].start, got[0].spans[0].stop) == (300, 351)
    assert passages.find_repeated_passages(docs.limit(0)).count() == 0


def test_common_phrase_hides_no_longer_passage(spark):
    # All texts share 35 words; only texts 2k and 2k + 1 share more around them.
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    phrase, rows = prose(35), []
    for k in range(40):
        around = prose(12), prose(13)
        alone = k >= 30
        for i in range(2):
            before, after = (prose(12), prose(13)) if alone else around
            rows.append((2 * k + i, " ".join(prose(40) + before + phrase + after + prose(40))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.partners for r in passages.find_repeated_passages(docs).collect()}
    assert got == {i: [i ^ 1] if i < 60 else [] for i in range(80)}


def test_exact_passages_in_edited_copies(spark):
    # Pairs of a long text and its copy with 3 % of the words changed: too many for the whole, not for parts.
    rng = random.Random(6)
    rows, exact = [], {}
    for k in range(12):
        text = [f"w{rng.randrange(10**6)}" for _ in range(1000)]
        changed = sorted(rng.sample(range(1000), 30))
        copy = [f"changed{i}" if i in changed else w for i, w in enumerate(text)]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(copy))]
        exact[k] = [(s + 1, e) for s, e in zip([-1, *changed], [*changed, 1000]) if e - s > passages.PASSAGE]
    assert sum(map(len, exact.values())) > 12
    got = {r.doc_id: r.spans for r in passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, runs in exact.items():
        for doc_id in (2 * k, 2 * k + 1):
            assert all(any(x.start <= s and e <= x.stop for x in got[doc_id]) for s, e in runs)


def test_changed_word_at_every_position():
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    for changed in range(60):
        shared = prose(60)
        edited = shared[:changed] + ["changed"] + shared[changed + 1:]
        a, b = (passages.shingles(" ".join(prose(90) + x + prose(90))) for x in (shared, edited))
        # Words before or after the changed one that make no whole shingle are not in common.
        start = changed + 1 if changed < passages.SHINGLE else 0
        stop = changed if changed >= 60 - passages.SHINGLE else 60
        place = 90 + (start if changed > 30 else stop - passages.SHINGLE)
        found, _ = passages.compare(a, b, [{"signature": 1, "place": place, "other_place": place}])
        assert found == [(90 + start, 90 + stop - passages.SHINGLE + 1) * 2]


def test_every_shared_passage_has_a_common_signature():
    rng = np.random.default_rng(5)
    codes = lambda n: rng.integers(0, 2**63, n, np.uint64)
    for _ in range(40):
        shared = codes(passages.LEAST)
        texts = [np.concatenate([codes(rng.integers(90)), shared, codes(rng.integers(90))]) for _ in range(2)]
        found, owner, places = passages.signatures([codes(30), texts[0], codes(0), texts[1], codes(200)])
        assert set(owner) == {1, 3, 4} and all(0 <= p < len(texts[k // 2]) for k, p in zip(owner, places) if k < 4)
        assert set(found[owner == 1]) & set(found[owner == 3])


def test_texts_without_windows_leave_the_search(spark, monkeypatch):
    rng, seen, meet = random.Random(4), [], passages._meet
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    phrase, longer = prose(40), prose(20)
    rows = [prose(200) for _ in range(20)] + [prose(60) + phrase + prose(60)] + [prose(60) + phrase + longer + prose(60) for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    monkeypatch.setattr(passages, "_meet", lambda windows, texts: seen.append(texts.count()) or meet(windows, texts))
    got = {r.doc_id: r.partners for r in passages.find_repeated_passages(docs).collect()}
    assert {i: p for i, p in got.items() if p} == {21: [22], 22: [21]}
    assert seen[0] == 23 and len(seen) > 1 and max(seen[1:]) <= 3


def test_a_text_is_prepared_once_for_all_that_meet_it(monkeypatch):
    rng, read, shingles = random.Random(9), [], passages.shingles
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = prose(70)
    other = " ".join(prose(20) + shared)
    texts = [" ".join(prose(10 * k) + shared + prose(5)) for k in range(4)]
    met = [[{"signature": 1, "place": 10 * k + 9, "other_place": 29}] for k in range(4)]
    monkeypatch.setattr(passages, "shingles", lambda text: read.append(text) or shingles(text))
    found = passages._compared.func(pd.Series(texts), pd.Series([other] * 4), pd.Series(met))
    assert read.count(other) == 1
    assert [[tuple(p.values()) for p in row] for row in found["passages"]] == [[(10 * k, 10 * k + 70, 20, 90)] for k in range(4)]
