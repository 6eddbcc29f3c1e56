"""Substring near-duplicates: passages of 50 words or more that texts share.

A text's five-word shingles are ranked by several hash functions. For each, the
Cartesian tree over the ranks gives compact windows: all stretches between
``left`` and ``right`` that contain ``place`` have their smallest hash there. So a
few windows stand for the signatures of every passage of a text, of any length.
A signature joins the smallest hash with the next smallest one near it, before or
after: every passage reaches far enough to one side to contain both.

Windows with one signature meet in a join: each is compared with the window of
the group's first text, and never all with all. The longest passages around the
common shingle that begin and end with common ones and have a similarity (Jaccard)
of ``SIMILARITY`` or more are repeated. Windows that have less in common with the
first text meet again among themselves, told apart by the shingles where their
match with it ended, until no group is left. So a common phrase hides no longer passage that
some of its texts share.

Defined results: null and short texts repeat nothing; texts that are equal as a
whole are searched once, and each of their documents is repeated in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StructField, StructType

from kairos.llm.tables import discard, materialize, read_corpus
from kairos.session import ship_package

SHINGLE = 5
PASSAGE = 50
SIMILARITY = 0.8
FUNCTIONS = 4
#: So many matched shingles make up for an unmatched one of either text: passages whose
#: matches outweigh their gaps have a similarity of ``SIMILARITY`` or more.
GAP = 4
LEAST = PASSAGE - SHINGLE + 1
#: A passage of ``LEAST`` shingles has so many to one side, at least, of any place in it.
REACH = (LEAST - 1) // 2


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's shingles, in order."""
    words = (text or "").lower().split()
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    codes = pd.util.hash_array(np.array(words, object), categorize=False)
    total = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(total) + k]
        total ^= total >> np.uint64(29)
    return total


def compact_windows(ranks: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``left``, ``place`` and ``right`` (inclusive) of every window of ``LEAST`` shingles or more."""
    todo = [(0, len(ranks) - 1)]
    while todo:
        left, right = todo.pop()
        if right - left + 1 >= LEAST:
            smallest = np.flatnonzero(ranks[left:right + 1] == ranks[left:right + 1].min())
            place = left + int(smallest[len(smallest) // 2])  # equal shingles split in the middle
            yield left, place, right
            todo += [(left, place - 1), (place + 1, right)]


def _ranks(codes: np.ndarray, function: int) -> np.ndarray:
    mixed = (codes ^ np.uint64(0xA0761D6478BD642F * (function + 1) % 2**64)) * np.uint64(0xE7037ED1A0B428DB)
    return mixed ^ (mixed >> np.uint64(32))


def _stretch(matched: np.ndarray, place: int) -> tuple[int, int]:
    """The stretch around ``place`` in which matches outweigh gaps, end exclusive."""
    score = np.where(matched, 1, -GAP)
    return place - int(score[place::-1].cumsum().argmax()), place + int(score[place:].cumsum().argmax()) + 1


def _joined(signature: np.ndarray, other: np.ndarray, side: int) -> np.ndarray:
    """A signature refined by another hash on one side of it."""
    mixed = (signature * np.uint64(0x9FB21C651E98DF25)) ^ (other + np.uint64(side))
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest value of every window of ``size``, from windows that double in size."""
    width = 1
    while 2 * width <= size:
        values, width = best(values[:-width], values[width:]), 2 * width
    return best(values[:len(values) - (size - width)], values[size - width:])


def signatures(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all compact windows of some texts' shingles under every hash function, with their text and place."""
    sizes = np.array([len(codes) for codes in texts], np.int64)
    codes, ends = np.concatenate([*texts, np.zeros(0, np.uint64)]), sizes.cumsum()
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    owner = np.repeat(np.arange(len(texts)), sizes)
    start, stop, at = (ends - sizes)[owner], ends[owner], np.arange(len(codes))
    whole = (stop - at >= LEAST)[:max(len(codes) - LEAST + 1, 0)]
    for function in range(FUNCTIONS if whole.any() else 0):
        ranks = _ranks(codes, function)
        # The places of compact windows are those where a window of LEAST shingles has its smallest hash.
        smallest = np.pad(np.where(whole, _sliding(np.minimum, ranks, LEAST), 0), LEAST - 1)
        places = np.flatnonzero(_sliding(np.maximum, smallest, LEAST) == ranks)
        near = _sliding(np.minimum, ranks, REACH)
        before, after = places[places - start[places] >= REACH], places[stop[places] - places > REACH]
        before = before[ranks[before] <= near[before - REACH]]
        after = after[ranks[after] <= near[after + 1]]
        # Where a window has its smallest hash twice, equal shingles are split in the middle.
        twice = (np.diff(places) < LEAST) & (ranks[places[1:]] == ranks[places[:-1]])
        split = np.unique(owner[places[1:][twice]])
        if len(split):
            windows = np.concatenate([np.array([*compact_windows(ranks[ends[k] - sizes[k]:ends[k]])], np.int64).reshape(-1, 3)
                                      + ends[k] - sizes[k] for k in split])
            left, place, right = windows.T
            before = np.append(before[~np.isin(owner[before], split)], place[place - left >= REACH])
            after = np.append(after[~np.isin(owner[after], split)], place[right - place >= REACH])
        found += [(_joined(ranks[before], near[before - REACH], 1), before),
                  (_joined(ranks[after], near[after + 1], 2), after)]
    places = np.concatenate([p for _, p in found])
    return np.concatenate([s for s, _ in found]), owner[places], places - start[places]


def _hopeful(matched: np.ndarray) -> np.ndarray:
    """Which places lie in a stretch of ``LEAST`` shingles or more whose matches make up for its gaps."""
    score = np.append(0, np.where(matched, 1, -GAP).cumsum())
    # For each beginning, the last end with no lower score.
    last = len(score) - np.searchsorted(np.maximum.accumulate(score[::-1]), score)
    last -= 1
    reach = np.maximum.accumulate(np.where(last - np.arange(len(score)) >= LEAST, last, 0))
    return reach[:-1] > np.arange(len(matched))


class Numbered:
    """A text's shingles with a number for each distinct one: found once for all texts that it is compared with."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.distinct, numbers = np.unique(codes, return_inverse=True)
        self.numbers = numbers.astype(np.int64)

    def numbers_of(self, other: np.ndarray) -> np.ndarray:
        """This text's numbers for another one's shingles; those that it lacks get the number after its last."""
        at = np.searchsorted(self.distinct, other)
        return np.where(self.distinct.take(at, mode="clip") == other, at, len(self.distinct))

    @cached_property
    def places(self) -> np.ndarray:
        return _places(self.numbers)

    @cached_property
    def places_back(self) -> np.ndarray:
        return _places(self.numbers[::-1])


def _places(numbers: np.ndarray) -> np.ndarray:
    """The places of each shingle, one after the other in a single sorted array."""
    return np.append(np.sort(numbers * (len(numbers) + 1) + np.arange(len(numbers))), np.iinfo(np.int64).max)


class Matches:
    """The shingles that one text has in common with another, read onwards from a place in both."""

    def __init__(self, a: np.ndarray, b: np.ndarray, places: np.ndarray):
        self.a, self.b, self.places, self.width = a, b, places, len(b) + 1
        # Searches from different runs soon pass the same places.
        self.known: dict[tuple[int, int], tuple[int, tuple[int, int, int] | None]] = {}

    def run(self, x: int, y: int) -> int:
        """How many shingles are equal from ``x`` and ``y`` on."""
        n = min(len(self.a) - x, len(self.b) - y)
        differ = self.a[x:x + n] != self.b[y:y + n]
        return int(differ.argmax()) if differ.any() else n

    def following(self, x: int, y: int, most: int) -> tuple[int, int, int] | None:
        """The run after the next gap of at most ``most`` shingles in both texts together: where it begins, and its length."""
        searched, found = self.known.get((x, y), (-1, None))
        if not found and most > searched:
            at = self.nearest(x, y, most)
            found = at and (*at, self.run(*at))
            self.known[x, y] = most, found
        return found if found and found[0] - x + found[1] - y <= most else None

    def nearest(self, x: int, y: int, most: int) -> tuple[int, int] | None:
        """The next common shingle, with the fewest and at most ``most`` others skipped in both texts together."""
        found, k, step = None, x, 64
        while k < min(len(self.a), x + most + 1):
            first = self.a[k:k + step] * self.width
            skipped = self.places[np.searchsorted(self.places, first + y)] - first - y
            total = np.where(skipped < len(self.b) - y, skipped + np.arange(k - x, k - x + len(first)), most + 1)
            best = int(total.argmin())
            if total[best] <= most:
                found, most = (k + best, y + int(skipped[best])), int(total[best]) - 1
            k, step = k + step, 2 * step
        return found

    def ends(self, x: int, y: int, spare: int) -> np.ndarray:
        """Where a passage that reaches up to ``x`` and ``y`` can end: length in both texts and score of what is added.

        Leaves out ends that cost more than ``spare`` and all that could still follow.
        """
        found, score, at = [(0, 0, 0)], 0, (x, y)
        while run := self.following(*at, (score + spare + min(len(self.a) - at[0], len(self.b) - at[1])) // GAP):
            n = run[2]
            score += n - GAP * (run[0] - at[0] + run[1] - at[1])
            at = run[0] + n, run[1] + n
            found.append((at[0] - x, at[1] - y, score))
        return np.array(found)


def _widest(onwards: Matches, back: Matches, start: int, other_start: int, n: int) -> tuple[int, int, int, int] | None:
    """The longest near-equal passages around a run of ``n`` equal shingles; ``None`` if they are too short."""
    stop, other_stop = start + n, other_start + n
    size, other_size = len(onwards.a), len(onwards.b)
    before = back.ends(size - start, other_size - other_start, n + min(size - stop, other_size - other_stop))
    after = onwards.ends(stop, other_stop, n + int(before[:, 2].max()))
    # For each beginning, the last end whose score makes up for it.
    highest = np.maximum.accumulate(after[::-1, 2])
    last = len(after) - 1 - np.searchsorted(highest, -n - before[:, 2])
    both = np.where(last >= 0, before[:, 0] + before[:, 1] + after[last, 0] + after[last, 1], -1)
    left, right = before[both.argmax()], after[last[both.argmax()]]
    found = (start - int(left[0]), stop + int(right[0]), other_start - int(left[1]), other_stop + int(right[1]))
    return found if min(found[1] - found[0], found[3] - found[2]) >= LEAST else None


def _rearranged(a: np.ndarray, b: Numbered, numbers: np.ndarray, in_b: np.ndarray, at_a: int, at_b: int,
                in_stretch: dict[tuple[int, int], np.ndarray]) -> tuple[int, int, int, int] | None:
    """Passages around a common shingle that have most shingles in common, in whatever order.

    ``in_stretch`` keeps which shingles of ``b`` lie in a stretch of ``a``: many places share one.
    """
    start, stop = _stretch(in_b, at_a)
    if stop - start >= LEAST:
        if (start, stop) not in in_stretch:
            present = np.zeros(len(b.distinct) + 1, bool)
            present[numbers[start:stop]] = True
            in_stretch[start, stop] = present[b.numbers]
        other_start, other_stop = _stretch(in_stretch[start, stop], at_b)
        if other_stop - other_start >= LEAST:
            own, other = set(a[start:stop].tolist()), set(b.codes[other_start:other_stop].tolist())
            if len(own & other) >= SIMILARITY * len(own | other):
                return start, stop, other_start, other_stop
    return None


def compare(a: np.ndarray, b: np.ndarray | Numbered, meetings: list[dict]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Near-equal passages of two texts around their common shingles, as shingle ranges of both.

    Also returns (signature, place) for the meetings without such a passage,
    refined by the nearest shingles of ``a`` on both sides that ``b`` lacks: texts
    that share a longer passage there have at least one of them in common, unless
    ``b`` has all its shingles in another order.
    """
    passages, apart, tried, in_stretch = set(), [], {}, {}
    b = b if isinstance(b, Numbered) else Numbered(b)
    numbers, size = b.numbers_of(a), len(b.codes)
    in_b = numbers < len(b.distinct)
    missing, hopeful = np.flatnonzero(~in_b), _hopeful(in_b)
    if any(hopeful[m["place"]] for m in meetings):
        onwards, back = Matches(numbers, b.numbers, b.places), Matches(numbers[::-1], b.numbers[::-1], b.places_back)
    for m in meetings:
        at_a, at_b = m["place"], m["other_place"]
        if any(s <= at_a < e and t <= at_b < f for s, e, t, f in passages):
            continue
        if hopeful[at_a]:
            before = back.run(len(a) - at_a, size - at_b)
            start, stop = at_a - before, at_a + onwards.run(at_a, at_b)
            run = start, at_b - before, stop - start
            if run not in tried:
                found = [_widest(onwards, back, *run), _rearranged(a, b, numbers, in_b, at_a, at_b, in_stretch)]
                tried[run] = max(filter(None, found), key=lambda p: p[1] - p[0] + p[3] - p[2], default=None)
            if tried[run]:
                passages.add(tried[run])
                continue
        apart.append((m["signature"], at_a))
    signature, places = np.array(apart, np.int64).reshape(-1, 2).T
    k = np.searchsorted(missing, places)
    refined = []
    for side, has, end in ((1, k > 0, k - 1), (2, k < len(missing), k)):
        found = _joined(signature[has].view(np.uint64), a[missing[end[has]]], side)
        refined += zip(found.view(np.int64).tolist(), places[has].tolist())
    return sorted(passages), refined


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, first, held = [], 0, 0
        for row, text in enumerate(batch.column("text"), 1):
            texts.append(shingles(text.as_py()))
            if row == len(batch) or (held := held + len(texts[-1])) >= TOGETHER:
                found, owner, places = signatures(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("number").take(pa.array(first + owner)),
                     pa.array(places.astype(np.int32))], ["signature", "number", "place"])
                texts, first, held = [], row, 0


#: Texts are searched for windows together until they have so many shingles.
TOGETHER = 50_000


def _rows_of(**fields: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(name, kind) for name, kind in fields.items()]))


_COMPARED = StructType([
    StructField("passages", _rows_of(start=IntegerType(), stop=IntegerType(), other_start=IntegerType(), other_stop=IntegerType())),
    StructField("apart", _rows_of(signature=LongType(), place=IntegerType()))])


@F.pandas_udf(_COMPARED)
def _compared(text: pd.Series, other: pd.Series, meetings: pd.Series) -> pd.DataFrame:
    rows, last, numbered = [], None, None
    for a, b, met in zip(text, other, meetings):
        # Rows with the same other text come one after the other.
        if b != last:
            last, numbered = b, Numbered(shingles(b))
        passages, apart = compare(shingles(a), numbered, list(met))
        # In words: the last shingle reaches further.
        rows.append(([{"start": s, "stop": e + SHINGLE - 1, "other_start": t, "other_stop": f + SHINGLE - 1}
                      for s, e, t, f in passages], [{"signature": s, "place": p} for s, p in apart]))
    return pd.DataFrame(rows, columns=["passages", "apart"])


def _meet(windows: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Compare every window with its group's first text; ``None`` if no two texts meet. Discards the windows.

    Also returns the texts that met: no others can meet again.
    """
    first = materialize(windows.groupBy("signature").agg(F.min("number").alias("other"), F.max("number").alias("last"))
                        .filter("other < last").drop("last"), "first_texts")
    if first.isEmpty():
        discard(windows)
        return None
    shared = materialize(windows.join(first, "signature"), "shared_windows")
    discard(windows)
    discard(first)
    places = shared.filter("number = other").groupBy("signature").agg(F.min("place").alias("other_place"))
    # A small table of pairs spares the texts a shuffle.
    pairs = materialize(shared.filter("number != other").join(places, "signature").groupBy("number", "other").agg(
        F.collect_set(F.struct("signature", "place", "other_place")).alias("met")), "pairs")
    discard(shared)
    # Most texts meet no other: only those that do are sent to both joins.
    meeting = materialize(texts.select("number", "text", "first").join(
        pairs.select(F.explode(F.array("number", "other")).alias("number")).distinct(), "number", "left_semi"), "texts_meeting")
    own = meeting.select("number", "text", "first")
    # A merge join leaves the rows of one other text beside each other.
    others = meeting.hint("merge").select(F.col("number").alias("other"), F.col("text").alias("other_text"), F.col("first").alias("other_first"))
    compared = materialize(pairs.join(own, "number").join(others, "other").select(
        "number", "other", "first", "other_first", _compared("text", "other_text", "met").alias("c"))
        .select("number", "other", "first", "other_first", "c.*"), "passages")
    discard(pairs)
    return compared, meeting


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (word ranges that other texts repeat) and ``partners`` (a doc_id of each such text)."""
    ship_package(docs.sparkSession)
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    texts = materialize(docs.select("doc_id", "text", key.alias("key")).groupBy("key").agg(
        F.first("text").alias("text"), F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("number", F.monotonically_increasing_id()), "texts")
    windows = materialize(texts.select("number", "text").mapInArrow(
        _windows, "signature long, number long, place int"), "windows")
    met, left = [], texts
    while (found := _meet(windows, left)) is not None:
        compared, meeting = found
        if left is not texts:
            discard(left)
        left = meeting
        met.append(compared.select("number", "other", "first", "other_first", F.explode("passages").alias("p")))
        windows = materialize(compared.select("number", F.explode("apart").alias("w")).select(
            "w.signature", "number", "w.place").distinct(), "windows")
    if left is not texts:
        discard(left)
    none = texts.select("number", F.col("number").alias("other"), "first", F.col("first").alias("other_first"), F.expr(
        "named_struct('start', 0, 'stop', 0, 'other_start', 0, 'other_stop', 0)").alias("p")).limit(0)
    shared = reduce(DataFrame.union, met, none)
    both = shared.select("number", F.col("other_first").alias("partner"), "p.start", "p.stop").union(
        shared.select("other", "first", "p.other_start", "p.other_stop"))
    spans = both.groupBy("number").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
                                    F.sort_array(F.collect_set("partner")).alias("partners"))
    n_words = F.size(F.array_remove(F.split(F.trim("text"), r"\s+"), ""))
    whole = texts.filter((F.col("copies") > 1) & (n_words >= PASSAGE)).select(
        "number", F.struct(F.lit(0).alias("start"), n_words.alias("stop")).alias("whole"), "first")
    marks = spans.join(whole, "number", "full").join(texts.select("number", "key"), "number").select(
        "key", F.when(F.col("whole").isNotNull(), F.array("whole")).otherwise(F.col("spans")).alias("spans"),
        F.array_compact(F.array_union(F.coalesce("partners", F.array().cast(spans.schema["partners"].dataType)),
                                      F.array("first"))).alias("partners"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return docs.select("doc_id", key.alias("key")).join(marks, "key", "left").select(
        "doc_id", F.coalesce("spans", empty).alias("spans"),
        F.coalesce("partners", F.array().cast(spans.schema["partners"].dataType)).alias("partners"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the passages that other documents repeat, and those documents."""
    found = find_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return found.withColumn("repeated", F.size("spans") > 0)
