"""SimHash near-duplicates: exact Hamming search with vantage-point trees.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it. Documents link when their fingerprints differ in at
most ``MAX_BITS`` bits; linked documents form groups.

Distinct fingerprints are dealt into shards and each shard is searched with a
vantage-point tree:

* Distance to a vantage point cuts the fingerprints into shells one wider than
  the radius. By the triangle inequality, near pairs lie in the same or
  adjoining shells, so a fingerprint near a boundary also joins the next shard.
* In 64 dimensions shells alone prune little, so shards are keyed by blocks of
  bits as well: of ``MAX_BITS + r`` blocks, ``r`` must be equal in a near pair.
  ``r`` follows the number of fingerprints and keeps shards small at any size.
* Inside a shard, a tree halves the fingerprints by distance to a vantage
  point, and compares across the boundary only what the triangle bound allows.

Shards above ``SHARD`` fingerprints are split into parts that meet pairwise in
tasks of their own. Tasks return a spanning set of links, never all pairs.

Defined results: texts without words, and null texts, have fingerprint zero and
link like any other; rows that repeat a doc_id count once each; a null doc_id
is grouped but never names a group unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.llm.graph import components
from kairos.llm.tables import materialize, read_corpus
from kairos.session import ship_package

SHINGLE = 4
MAX_BITS = 4
SEED = 42
SHARD = 16_384
#: Aim of the block keys: this many fingerprints in a shard, were they evenly spread.
EVEN_SHARD = 2_048
LEAF = 256
#: A fixed vantage point for the shells: alternating bits, as far from all-zero as from all-one.
VANTAGE = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of one text, as a signed integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64, n)
    return int(_majority(hashes).view(np.int64))


def _majority(hashes: np.ndarray) -> np.uint64:
    """Bits set in over half of the hashes, counted in byte lanes of up to 255 hashes."""
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    lanes = padded.reshape(-1, 255)
    result = np.uint64(0)
    for bit in range(8):
        sums = ((lanes >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(axis=1, dtype=np.uint64)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            result |= np.uint64(1 << (8 * int(byte) + bit))
    return result


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.withColumn("_fingerprint", _fingerprints(shingle)(F.col("text")))


class NearPairs:
    """Components among the codes of one shard, found with a vantage-point tree."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.root = np.arange(len(codes))

    def _merge(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        step = max(1, (1 << 18) // max(1, len(right)))
        for k in range(0, len(left), step):
            rows = left[k:k + step]
            near = np.bitwise_count(self.codes[rows][:, None] ^ self.codes[right][None, :]) <= self.radius
            i, j = np.nonzero(near)
            self._merge(rows[i], right[j])

    def search(self, members: np.ndarray) -> None:
        if len(members) <= LEAF:
            return self._compare(members, members)
        distance = np.bitwise_count(self.codes[members] ^ self.codes[members[0]]).astype(int)
        middle = int(np.median(distance))
        inner = distance <= middle
        if inner.all():
            inner = distance < middle
        if not inner.any():
            return self._compare(members, members)
        self.search(members[inner])
        self.search(members[~inner])
        edge = distance[inner].max()
        for d in range(edge - self.radius + 1, edge + 1):  # triangle bound: |difference| <= radius
            self._compare(members[distance == d], members[~inner & (distance <= d + self.radius)])

    def links(self) -> list[tuple[int, int]]:
        self.search(np.arange(len(self.codes)))
        moved = np.flatnonzero(self.root != np.arange(len(self.codes)))
        signed = self.codes.view(np.int64)
        return list(zip(signed[moved].tolist(), signed[self.root[moved]].tolist()))


def _shard_links(radius: int):
    @F.pandas_udf("array<struct<a: long, b: long>>")
    def of(shards: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in shards:
            yield pd.Series([[{"a": a, "b": b} for a, b in NearPairs(
                np.unique(np.asarray(codes, np.int64).view(np.uint64)), radius).links()] for codes in batch])

    return of


def _block_keys(n: int, radius: int) -> list[int]:
    """Bit masks such that two codes within the radius agree on all bits of at least one."""
    for equal in range(1, 5):
        blocks = np.array_split(np.arange(64), radius + equal)
        if n / 2 ** (64 * equal // (radius + equal)) <= EVEN_SHARD:
            break
    return [sum(1 << int(bit) for k in chosen for bit in blocks[k])
            for chosen in combinations(range(len(blocks)), equal)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def link_fingerprints(codes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``node``, ``root`` for the distinct fingerprints of column ``code`` that have a link."""
    masks = _block_keys(codes.count(), radius)
    width = radius + 1
    distance = F.bit_count(F.col("code").bitwiseXOR(F.lit(VANTAGE)))
    shell = F.floor(distance / width)
    keyed = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for k, m in enumerate(masks)])).alias("k"), F.explode(F.when(
            distance % width < radius, F.array(shell, shell - 1)).otherwise(F.array(shell))).alias("shell"))
    keyed = keyed.select("code", "k.*", "shell")
    keys = ["block", "bits", "shell"]
    sizes = keyed.groupBy(*keys).count().filter("count > 1")
    parts = F.ceil(F.col("count") / SHARD)
    own = F.pmod(F.xxhash64("code"), parts)
    meetings = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    shards = (keyed.join(sizes, keys).withColumn("meeting", F.explode(meetings))
              .groupBy(*keys, "meeting").agg(F.collect_list("code").alias("codes")).filter(F.size("codes") > 1))
    pairs = shards.select(F.explode(_shard_links(radius)("codes")).alias("p")).select("p.a", "p.b")
    return components(pairs)


def group_near_duplicates(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Per distinct ``_fingerprint``: ``component_id``, the least doc_id of its group, and the group's ``root``."""
    ship_package(prints.sparkSession)
    codes = materialize(prints.groupBy(F.col("_fingerprint").alias("code")).agg(F.min("doc_id").alias("first")), "codes")
    linked = link_fingerprints(codes.select("code"), radius)
    rooted = codes.join(linked, codes["code"] == linked["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select(F.col("code").alias("_fingerprint"), "root", "first", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that of its least doc_id.

    Null ids come last. Should the least doc_id stand in several rows of a group, the row of the least
    fingerprint stays. Groups are told apart by their texts, so unrelated rows may share an id or have none.
    """
    prints = materialize(with_fingerprint(docs).select("doc_id", "_fingerprint"), "fingerprints")
    groups = group_near_duplicates(prints)
    chosen = groups.groupBy("root").agg(F.min(F.struct(F.col("first").isNull(), "first", "_fingerprint")).alias("c"))
    chosen = materialize(chosen.select(F.col("c.first").alias("_id"), F.col("c._fingerprint").alias("_f")), "chosen")
    rows = with_fingerprint(docs)
    kept = rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["_id"]) & (rows["_fingerprint"] == chosen["_f"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_fingerprint"]).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the least doc_id of its group of near-duplicates."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    prints = materialize(with_fingerprint(docs).select("doc_id", "_fingerprint"), "fingerprints")
    return prints.join(group_near_duplicates(prints).drop("first", "root"), "_fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("_fingerprint")), 16, "0").alias("fingerprint"), "component_id")
