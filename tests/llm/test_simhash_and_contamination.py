import random
import re

import xxhash

from kairos.llm import contamination, simhash


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(6)
    base = [[f"w{rng.randrange(9999)}" for _ in range(400)] for _ in range(40)]
    texts = [" ".join(w) for w in base] + [" ".join(w[:200] + ["new"] + w[200:]) for w in base] + [None, "", "A b", "a B"] * 2
    docs = spark.createDataFrame([(i + 5, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, code int")
    prints = simhash.materialize(simhash.with_fingerprint(docs).select("doc_id", "_fingerprint"), "test")
    got = {r.doc_id: (r._fingerprint % 2**64, r.component_id)
           for r in prints.join(simhash.group_near_duplicates(prints), "_fingerprint").collect()}
    codes = {i + 5: brute_fingerprint(t) for i, t in enumerate(texts)}
    root = {i: i for i in codes}
    for _ in range(10):
        for i in codes:
            root[i] = min(root[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 4)
    assert got == {i: (codes[i], root[i]) for i in codes}


def test_contamination_equals_brute_force(spark):
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(9999)}" for _ in range(n)]
    items = [prose(40), prose(13), prose(3), [], prose(20)]
    texts = [prose(100) + items[0][5:30] + prose(50), items[1], prose(500) + items[2], prose(80), [], items[4][:12], items[2] * 3]
    words = lambda x: " ".join(x).upper() + "!"
    docs = spark.createDataFrame([(i, words(t), "x") for i, t in enumerate(texts)] + [(99, None, "x")], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(i, words(t)) for i, t in enumerate(items)] + [(50, None)], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_benchmark_text(docs.drop("items"), benchmark).collect()}
    for i, text in enumerate(texts):
        hit, found = set(), set()
        for k, item in enumerate(items):
            n = min(13, len(item))
            windows = {tuple(item[j:j + n]) for j in range(len(item) - n + 1)} if item else set()
            for j in range(len(text) - n + 1):
                if tuple(text[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found.add(str(k))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(text), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(text))
    assert len(got) == len(texts) + 1 and got[99].n_words == 0


def test_unrelated_rows_without_or_with_a_shared_id_all_stay(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(300)) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (3, texts[2]), (None, texts[3]), (None, texts[0])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, texts[0]), (0, texts[1]), (3, texts[2]), (7, texts[3])])
