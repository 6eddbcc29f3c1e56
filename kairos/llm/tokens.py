"""Token files with random access: documents as directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id; a continuation bitmap marks the ids that go on, and level 1 holds
only their next chunks, and so on. A rank directory (set bits before each block
of the bitmap) leads from a place on one level to its place on the next, so
:func:`token_at` reads any token without decoding its neighbours.

A token file is a Parquet folder of documents in ascending ``doc_id`` order:
``part`` and ``place`` (where its ids start within the part), ``n_tokens`` and
``codes``. Spark writes and commits it, so it can lie in any store and survives
lost executors.

Defined results: a null text is empty and holds only the end id; a null
``doc_id`` comes first; rows that repeat a ``doc_id`` follow each other; an
empty table gives an empty file.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from kairos.llm.tables import read_corpus
from kairos.session import ship_package, work_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
RANK_BLOCK = 64  # bytes of bitmap for each entry of the rank directory
#: Memory that a Python worker may spend on words it has encoded, and what a word takes beside its letters and ids.
KNOWN_BYTES = 320_000_000
WORD_BYTES = 240
MET_SLOTS = 1 << 23


def vocabulary_path(path: str | None = None) -> str:
    """A tokenizer file: the given one, or the word vocabulary in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering each word's ids.

    Vocabularies that drop white space never join two words, so words can be
    encoded once each. Others get whole texts.
    """

    MARK = "\0"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        mark = self._ids("a"), self._ids(self.MARK), self._ids("b")
        self.by_word = len(mark[1]) == 1 and self._ids(f"a {self.MARK}\nb") == mark[0] + mark[1] + mark[2]
        self.mark = mark[1][0] if self.by_word else None
        # Words met again are kept. When the latest fill their share, those before them are forgotten.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.used = 0
        self.met = bytearray(MET_SLOTS)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        plain = [w for w in words if self.MARK not in w]
        ids = np.array(self._ids(f" {self.MARK} ".join(plain)), "<u4")
        # A mark is one id, so cutting the bytes needs no array for each word.
        packed, ends = ids.tobytes(), [*(4 * np.flatnonzero(ids == self.mark)).tolist(), 4 * len(ids)]
        starts = [0, *(end + 4 for end in ends)]
        found = {word: packed[start:end] for word, start, end in zip(plain, starts, ends)}
        if len(plain) < len(words):
            found |= {word: np.array(self._ids(word), "<u4").tobytes() for word in words if self.MARK in word}
        return found

    def encode(self, text: str | None) -> bytes:
        if not self.by_word:
            return np.array(self._ids(text or ""), "<u4").tobytes()
        words = (text or "").replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if not new:
            return b"".join(map(self.known.__getitem__, words))
        again = {word: self.before[word] for word in new if word in self.before}
        unknown = self._encode_words([*new.difference(again)])
        self.known |= again
        self.known |= unknown
        ids = b"".join(map(self.known.__getitem__, words))
        met = self.met
        for word, code in unknown.items():
            slot = hash(word) % MET_SLOTS
            if met[slot]:
                again[word] = code
            else:
                met[slot] = 1
                del self.known[word]
        self.used += sum(map(len, again)) + sum(map(len, again.values())) + WORD_BYTES * len(again)
        if self.used > KNOWN_BYTES // 2:
            self.known, self.before, self.used = {}, self.known, 0
        return ids


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The Python worker's encoder; tasks that follow on the worker find its words known."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def pack_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of an array of ids.

    Layout: number of levels, then their lengths (32 bits each), then for each
    level its chunks and, unless it is the last, bitmap and rank directory.
    """
    sizes, body, rest = [], [], ids.astype(np.uint32)
    while len(rest):
        sizes.append(len(rest))
        body.append(rest.astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        if not more.any():
            break
        bits = np.packbits(more, bitorder="little")
        counts = np.bitwise_count(bits).astype(np.uint32)
        ranks = np.concatenate(([0], np.add.reduceat(counts, np.arange(0, len(bits), RANK_BLOCK))[:-1].cumsum()))
        body += [bits.tobytes(), ranks.astype("<u4").tobytes()]
        rest = rest[more]
    return np.array([len(sizes), *sizes], "<u4").tobytes() + b"".join(body)


def _levels(codes: bytes) -> Iterator[tuple[int, int, int]]:
    """Length of each level, and where its chunks and its bitmap start."""
    n = int.from_bytes(codes[:4], "little")
    at = 4 + 4 * n
    for size in np.frombuffer(codes, "<u4", n, 4).tolist():
        yield size, at, at + size
        bitmap = -(-size // 8)
        at += size + bitmap + 4 * -(-bitmap // RANK_BLOCK)


def token_at(codes: bytes, i: int) -> int:
    """The i-th id, read in place."""
    value = shift = 0
    levels = list(_levels(codes))
    if not levels or not 0 <= i < levels[0][0]:
        raise IndexError(i)
    for k, (size, chunks, bitmap) in enumerate(levels):
        value |= codes[chunks + i] << shift
        shift += 8
        byte, bit = divmod(i, 8)
        if k + 1 == len(levels) or not codes[bitmap + byte] >> bit & 1:
            break
        block = byte // RANK_BLOCK
        directory = bitmap + -(-size // 8) + 4 * block
        before = codes[bitmap + block * RANK_BLOCK:bitmap + byte] + bytes([codes[bitmap + byte] & (1 << bit) - 1])
        i = int.from_bytes(codes[directory:directory + 4], "little") + int.from_bytes(before, "little").bit_count()
    return value


def unpack_codes(codes: bytes) -> np.ndarray:
    """All ids."""
    levels = list(_levels(codes))
    rest = np.zeros(0, np.uint32)
    for k, (size, chunks, bitmap) in reversed(list(enumerate(levels))):
        ids = np.frombuffer(codes, np.uint8, size, chunks).astype(np.uint32)
        if k + 1 < len(levels):
            more = np.unpackbits(np.frombuffer(codes, np.uint8, -(-size // 8), bitmap), count=size, bitorder="little")
            ids[more.astype(bool)] |= rest << 8
        rest = ids
    return rest


def write_token_file(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode the texts of ``docs`` and write them as a new token file."""
    ship_package(docs.sparkSession)
    vocabulary = vocabulary_path(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            places, sizes, codes = [], [], []
            for text in batch.column("text"):
                ids = np.frombuffer(encoder(vocabulary).encode(text.as_py()) + end, "<u4")
                places.append(place)
                sizes.append(len(ids))
                codes.append(pack_codes(ids))
                place += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(sizes), pa.int64()), pa.array(places, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(codes, pa.binary())],
                ["doc_id", "part", "place", "n_tokens", "codes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {kind}, part long, place long, n_tokens long, codes binary")
     .write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``codes``."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    return rows.join(before, "part").select(
        "doc_id", (F.col("_before") + F.col("place")).alias("start"), "n_tokens", "codes")


@F.pandas_udf(BinaryType())
def decoded(codes: pd.Series) -> pd.Series:
    """The ids as little-endian 32-bit integers."""
    return codes.map(lambda c: unpack_codes(c).astype("<u4").tobytes())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as a token file; per document its place in the file and a checksum of its ids."""
    path = work_path(spark, "llm", "token_file")
    write_token_file(read_corpus(spark, data_dir, "documents"), path)
    return read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32(decoded("codes")).alias("ids_crc32"))
