"""Packing documents into training sequences of several context sizes.

Every document's whole windows of the largest size become sequences of their
own. What is left is routed to the smallest context tier that holds it. Tiers
are packed from the longest to the shortest: a window takes documents of its
own tier, its gap is filled with the largest shorter ones that fit, and the last
gap with a part cut off a document. So windows are full, and most documents
stay whole.

Sequences of a tier are dealt into step groups of ``STEP_TOKENS`` tokens, which
makes every training step equally long whatever its context size.

Tasks pack the rows they read, in bounded portions and without a shuffle; each
leaves at most one padded sequence.

Defined results: a null text is empty and holds only the end id; repeated rows
are packed once each; an empty table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.tables import read_corpus
from kairos.llm.tokens import END_ID, encoder, vocabulary_path
from kairos.session import ship_package

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 131_072
#: A task packs once it holds this many tokens of remainders.
PORTION = 1 << 20

#: A stretch of a document still to be packed: length, document, start.
Piece = tuple[int, int, int]


def pack_portion(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows as (size, pieces), and the pieces that fill none.

    Each piece is at most as long as the largest tier.
    """
    rest, windows = sorted(pieces), []
    for below, size in zip((0, *tiers)[-2::-1], tiers[::-1]):
        total = sum(p[0] for p in rest)
        # A window opens with a document of this tier and closes once it is full.
        while rest and rest[-1][0] > below and total >= size:
            window, gap = [], size
            while gap:
                at = bisect_right(rest, (gap, float("inf"), 0))
                if at:
                    piece = rest.pop(at - 1)
                else:  # none fits: cut the shortest
                    n, doc, start = rest.pop(0)
                    piece = (gap, doc, start)
                    insort(rest, (n - gap, doc, start + gap))
                window.append(piece)
                gap -= piece[0]
            windows.append((size, window))
            total -= size
    return windows, rest


def pack_rest(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Windows for the last pieces of a task: the largest full tiers they make, then one to be padded."""
    windows, rest = [], sorted(pieces, reverse=True)
    while rest:
        total = sum(p[0] for p in rest)
        size = max((t for t in tiers if t <= total), default=tiers[-1])
        window, gap = [], size
        while rest and gap:
            n, doc, start = rest.pop()
            window.append((min(n, gap), doc, start))
            if n > gap:
                rest.append((n - gap, doc, start + gap))
            gap -= min(n, gap)
        windows.append((size, window))
    return windows


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, its place in the document and in a sequence, and its ids.

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence. ``context`` is the sequence's size, ``ids`` are little-endian
    32-bit integers.
    """
    ship_package(docs.sparkSession)
    vocabulary = vocabulary_path(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()
    largest = TIERS[-1]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 36
        made: Counter[int] = Counter()
        held: dict[int, tuple[object, bytes]] = {}
        pieces: list[Piece] = []
        rows: dict[str, list] = defaultdict(list)
        key = waiting = 0
        id_type = pa.int64()

        def emit(windows: list[tuple[int, list[Piece]]]) -> None:
            for size, window in windows:
                sequence, offset = task + made.total(), 0
                group = task + (made[size] // (STEP_TOKENS // size)) * len(TIERS) + TIERS.index(size)
                made[size] += 1
                for n, doc, start in window:
                    doc_id, ids = held[doc]
                    for name, value in (("doc_id", doc_id), ("start", start), ("length", n),
                                        ("doc_tokens", len(ids) // 4), ("sequence_id", sequence), ("offset", offset),
                                        ("context", size), ("step_group", group),
                                        ("ids", ids[4 * start:4 * (start + n)])):
                        rows[name].append(value)
                    offset += n

        def flush() -> Iterator[pa.RecordBatch]:
            if rows:
                types = {"doc_id": id_type, "ids": pa.binary()}
                yield pa.RecordBatch.from_pydict({k: pa.array(v, types.get(k, pa.int64())) for k, v in rows.items()})
                rows.clear()

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder(vocabulary).encode(text.as_py()) + end
                n, key = len(ids) // 4, key + 1
                held[key] = doc_id, ids
                whole = n - n % largest
                for start in range(0, whole, largest):
                    emit([(largest, [(largest, key, start)])])
                if n > whole:
                    pieces.append((n - whole, key, whole))
                else:
                    del held[key]
                waiting += n
                if waiting >= PORTION:
                    windows, pieces = pack_portion(pieces)
                    emit(windows)
                    held = {doc: held[doc] for _, doc, _ in pieces}
                    waiting = 0
                    yield from flush()
        windows, pieces = pack_portion(pieces)
        emit(windows + pack_rest(pieces))
        yield from flush()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "context long, step_group long, ids binary")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents``; per piece its place in document and sequence, and a checksum of its ids."""
    return pack_documents(read_corpus(spark, data_dir, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids")
