import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kairos.llm import packing, tokens

ODD_TEXTS = [None, "", " ", "Hello, World!", "a\0b \0 c", "It's   they'RE\n\nnow\tor\rnever", "naïve ΣΑΣ éé é ́x",
             "x<|endoftext|>y <|startoftext|>", "word " * 5000, "a" * 3000, "12345 67.89", "    \x1c \x85"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.vocabulary_path()


def expected_ids(vocabulary, text):
    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]


def test_encoding_by_word_equals_encoding_whole_texts(vocabulary):
    encode = tokens.TextEncoder(vocabulary)
    assert encode.by_word
    for text in ODD_TEXTS + ODD_TEXTS:
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == expected_ids(vocabulary, text)[:-1]


def test_a_vocabulary_with_spaces_gets_whole_texts(vocabulary):
    path = os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json")
    encode = tokens.TextEncoder(path)
    assert not encode.by_word
    assert np.frombuffer(encode.encode("two  words"), "<u4").tolist() == expected_ids(path, "two  words")[:-1]


@pytest.mark.parametrize("top", [200, 50_000, 2**32 - 1])
def test_codes_round_trip_and_random_access(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 7, 8, 9, 511, 512, 513, 5000):
        ids = rng.integers(0, top, n, dtype=np.uint32)
        codes = tokens.pack_codes(ids)
        assert tokens.unpack_codes(codes).tolist() == ids.tolist()
        for i in rng.integers(0, n, 50).tolist() if n else []:
            assert tokens.token_at(codes, i) == ids[i]
        with pytest.raises(IndexError):
            tokens.token_at(codes, n)


def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (3, "again", "y"), (3, "again", "y")]
    random.Random(1).shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)


def test_token_file(spark, vocabulary, tmp_path):
    rows, docs = odd_docs(spark)
    tokens.write_token_file(docs, f"{tmp_path}/file")
    got = tokens.read_token_file(spark, f"{tmp_path}/file").orderBy("start").collect()
    want = sorted(((d, expected_ids(vocabulary, t)) for d, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [d for d, _ in want]
    start = 0
    for r in got:
        ids = tokens.unpack_codes(r.codes).tolist()
        assert (r.doc_id, ids) in want
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    tokens.write_token_file(empty, f"{tmp_path}/file")
    assert tokens.read_token_file(spark, f"{tmp_path}/file").count() == 0
    assert packing.pack_documents(empty).count() == 0


def test_portion_fills_windows():
    rng = random.Random(5)
    pieces = [(rng.choice([1, 30, 200, 256, 700, 1500, 2047]), i, 0) for i in range(3000)]
    windows, rest = packing.pack_portion(pieces)
    assert all(sum(p[0] for p in w) == size for size, w in windows)
    assert {size for size, _ in windows} <= set(packing.TIERS)
    last = packing.pack_rest(rest)
    assert sum(sum(p[0] for p in w) < size for size, w in last) <= 1
    assert sum(p[0] for _, w in windows + last for p in w) == sum(p[0] for p in pieces)


def test_short_documents_keep_short_contexts():
    windows, rest = packing.pack_portion([(200, i, 0) for i in range(100)])
    assert {size for size, _ in windows} == {256}
    assert sum(p[0] for p in rest) < 256


def test_packing_keeps_every_id_once(spark, vocabulary):
    rows, docs = odd_docs(spark)
    rows = [(i, t) for i, (_, t, _) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs).collect()
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.array(expected_ids(vocabulary, text), "<u4")
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own]).tolist()[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own]).tolist()[:-1]]
        assert sum(p.length for p in own) <= own[0].context <= 2048


def test_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    file = {r.doc_id: r for r in tokens.token_file_index(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    path = tokens.vocabulary_path()
    for doc_id in list(texts)[::17]:
        ids = np.array(expected_ids(path, texts[doc_id]), "<u4")
        assert file[doc_id].ids_crc32 == zlib.crc32(ids.tobytes())
    packed = packing.packed_sequences(spark, folder).groupBy().sum("length").first()[0]
    assert packed == sum(r.n_tokens for r in file.values())
