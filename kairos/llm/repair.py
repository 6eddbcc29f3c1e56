"""Repair of conversation structure by the cheapest edits.

A sound conversation starts with at most one system turn, then alternates between user
and assistant and ends with the assistant; none of its turns is blank or a repeat.
:func:`diagnose` counts what is wrong with each conversation and plans the
cheapest edits; :func:`repaired_turns` applies them.

Edits: K keeps a turn (free), R makes it the user's or assistant's (2), D deletes it
(3; blank and repeated turns must go), I inserts an empty user or assistant turn
(2). A truncated turn that stays costs 1 more.

The edits of a conversation form a lattice of turns read and roles seen. Two searches
by Dijkstra's algorithm, one from each end, meet in it. They go on until no further
crossing can be as cheap as the best, and of all cheapest plans the one with the
alphabetically least audit (the initials of its edits in order) is taken.

The search sees three letters a turn at most, never its text, and conversations with the same
letters share one search. Turns stay rows throughout.

Defined results: turns are taken by ``turn``, nulls first, then by role and text; a null role or
text is empty; rows without a ``conv_id`` form one conversation; rows that repeat
are duplicates; other columns of the input are left out; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.session import ship_package

#: White space as in the patterns of the text statistics.
VISIBLE = r"[^\x20\x09-\x0D]"
CUT_OFF = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*+\z"

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1
#: Roles seen so far: none, system only, user last, assistant last. Each allows some initials next.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = ("user", "user", "assistant", "user")
ENDS = (0, 3)

PLAN = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("steps", T.ArrayType(T.StructType([
        T.StructField("place", T.IntegerType()), T.StructField("role", T.StringType())])))])


class _Lattice:
    """Nodes are ``4 * turns read + roles seen``, and one end behind them."""

    def __init__(self, turns: str):
        self.turns, self.n = turns, len(turns) // 2
        self.end = 4 * self.n + 4

    def edits(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Initial of each possible edit, the node it leads to and its cost."""
        read, seen = divmod(node, 4)
        if node == self.end:
            return
        if read == self.n and seen in ENDS:
            yield "", self.end, 0
        wanted = NEXT[seen][WANTED[seen][0]]
        yield "I", 4 * read + wanted, COSTS["I"]
        if read < self.n:
            initial, fault = self.turns[2 * read:2 * read + 2]
            yield "D", node + 4, COSTS["D"]
            if fault != "x":
                extra = TRUNCATED * (fault == "t")
                yield "R", 4 * read + 4 + wanted, COSTS["R"] + extra
                if initial in NEXT[seen]:
                    yield "K", 4 * read + 4 + NEXT[seen][initial], COSTS["K"] + extra

    def edits_into(self, node: int) -> Iterator[tuple[int, int]]:
        """The nodes that an edit leads from to ``node``, with its cost."""
        read = self.n if node == self.end else node // 4
        for start in range(max(4 * read - 4, 0), 4 * read + 4):
            for _, found, cost in self.edits(start):
                if found == node:
                    yield start, cost


def _settle(heap: list[tuple[int, int]], settled: dict[int, int], neighbours) -> list[tuple[int, int]]:
    """Take the nearest node from a heap; returns its neighbours with their distances through it."""
    distance, node = heappop(heap)
    if node in settled:
        return []
    settled[node] = distance
    reached = [(distance + cost, other) for other, cost in neighbours(node)]
    for entry in reached:
        heappush(heap, entry)
    return reached


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit for two letters a turn: initial of its role, and ``x`` if it must go or ``t`` if truncated."""
    lattice = _Lattice(turns)
    after, before = {}, {}  # distances from the start, and to the end
    forward, backward = [(0, 0)], [(0, lattice.end)]
    best = float("inf")
    while forward and backward and forward[0][0] + backward[0][0] <= best:
        if forward[0][0] <= backward[0][0]:
            reached, other = _settle(forward, after, lambda node: ((to, cost) for _, to, cost in lattice.edits(node))), before
        else:
            reached, other = _settle(backward, before, lattice.edits_into), after
        best = min([best, *(distance + other[node] for distance, node in reached if node in other)])

    def goes_on(at: int, node: int) -> list[tuple[str, int, int]]:
        """Edits of a node at a distance from the start that lie on a cheapest path."""
        return [(edit, to, at + cost) for edit, to, cost in lattice.edits(node)
                if to in before and at + cost + before[to] == best or to in crossing and at + cost == after[to]]

    crossing: set[int] = set()  # nodes of the forward search that a cheapest path passes
    for node in sorted(after, key=lambda node: (node // 4, after[node]), reverse=True):
        if goes_on(after[node], node):
            crossing.add(node)
    audit, node, at = [], 0, 0
    while node != lattice.end:
        edit, node, at = min(goes_on(at, node))
        audit.append(edit)
    return int(best), "".join(audit)


def edit_steps(turns: str, audit: str) -> list[dict]:
    """The repaired turns: ``place`` of the turn each one comes from, null if inserted, and its new ``role``, null if kept."""
    steps, read, seen = [], 0, 0
    for edit in audit:
        if edit != "I":
            read += 1
        if edit == "D":
            continue
        role = None if edit == "K" else WANTED[seen]
        seen = NEXT[seen][(role or turns[2 * read - 2])[0]]
        steps.append({"place": None if edit == "I" else read, "role": role})
    return steps


@F.pandas_udf(PLAN)
def _plan(turns: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(t) for t in turns]
    return pd.DataFrame({"cost": [cost for cost, _ in found], "audit": [audit for _, audit in found],
                         "steps": [edit_steps(t, audit) for t, (_, audit) in zip(turns, found)]})


def mark_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``turn``, ``role``, ``text`` and ``fault``: blank, duplicate, truncated or null."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    return placed.withColumn("fault", F.when(~F.col("text").rlike(VISIBLE), "blank").when(seen > 1, "duplicate")
                             .when(F.col("text").rlike(CUT_OFF), "truncated"))


def diagnose(marked: DataFrame) -> DataFrame:
    """Per conversation of :func:`mark_turns`: its faults, and the cheapest edits in ``cost``, ``audit`` and ``steps``."""
    ship_package(marked.sparkSession)
    order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
                       F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise("-"))
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    found = marked.select("conv_id", "place", "turn", "fault", pair.alias("pair"), new_turn.alias("new_turn"), letters.alias("letters")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count(F.when(F.col("new_turn"), 1)), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == name, name) for name in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au"), "illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letters"))), lambda t: t["letters"]), "").alias("letters"))
    return found.withColumn("_plan", _plan("letters")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_plan.cost", "_plan.audit", "_plan.steps")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` from 0, ``role`` and ``text`` of the sound conversations."""
    steps = plans.select("conv_id", F.posexplode("steps").alias("new_turn", "step")).select(
        F.col("conv_id").alias("id"), "new_turn", F.col("step.place").alias("from"), F.col("step.role").alias("new_role"))
    joined = steps.join(marked, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("from") == F.col("place")), "left")
    return joined.select(F.col("id").alias("conv_id"), F.col("new_turn").alias("turn"),
                         F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
