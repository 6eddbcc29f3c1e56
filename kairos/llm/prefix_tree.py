"""Conversations as a tree of shared openings, to see what serving them from a prefix cache saves.

Every distinct sequence of first turns is a node, the textless root included. Conversations
are sorted by their sequences of turn digests and cut into shards of neighbours. In each shard
the digests are encoded by a dictionary, and the distinct sequences are put into a
ternary search tree, medians first, which keeps it balanced. One pass over the tree, children
before parents, adds up members, leaves and savings.

Only nodes on the path of a shard's first or last sequence can go on in the next shard. These
boundary nodes are merged afterwards: sums add up, less what both shards counted of a path they share.
So an opening that a third of all conversations have is spread over many shards.

Defined results: turns are taken by ``turn``, nulls first, then by role and a digest of the text; a null role or text is
empty; rows without a ``conv_id`` belong to no conversation; rows that repeat are turns of
their own; other columns of the input are ignored; without any conversation there is no node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.llm.tables import materialize
from kairos.session import ship_package

#: Conversations in a shard.
SHARD = 4096

NODE = """shard long, key binary, parent_key binary, conv_id long, depth int, parent_conv_id long, boundary boolean,
    n_convs long, n_children long, leaf boolean, n_leaves long, bytes long, saved_bytes long, ends array<long>"""


class TernaryTree:
    """Sequences of codes. Every tree node is one prefix: its last code, links to prefixes with another last code
    (``low``, ``high``), and to those that are one longer (``longer``). Parents come before their children."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.longer = [-1], [0], [0], [0]
        self.parent, self.depth = [0], [0]

    def _new(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.low, 0), (self.high, 0), (self.longer, 0),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> list[int]:
        """Add a sequence; returns the nodes of all its prefixes from the root on."""
        path = [0]
        for code in codes:
            above = path[-1]
            links, at = self.longer, above
            while links[at]:
                at = links[at]
                if code == self.code[at]:
                    break
                links = self.low if code < self.code[at] else self.high
            else:
                links[at] = self._new(code, above)
                at = links[at]
            path.append(at)
        return path


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before its halves."""
    todo = [(0, n)]
    for low, high in todo:
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += [(low, middle), (middle + 1, high)]


def _path_keys(turns: tuple[bytes, ...]) -> Iterator[bytes]:
    """A digest for each prefix of a sequence, so that shards agree on their common nodes."""
    key = b""
    yield key
    for digest in turns:
        key = md5(key + digest).digest()
        yield key


def _shard_nodes(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard of sorted conversations: ``conv_id``, ``turns`` (digests) and ``sizes`` (bytes)."""
    paths = [tuple(turns) for turns in rows["turns"]]
    codes = {digest: code for code, digest in enumerate(sorted({digest for path in paths for digest in path}))}
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]] + [len(paths)]
    tree, ids = TernaryTree(), rows["conv_id"].to_numpy()
    distinct = len(starts) - 1
    ends: dict[int, np.ndarray] = {}
    size, keys = {0: 0}, {}
    for i in medians_first(distinct):
        path = tree.insert([codes[digest] for digest in paths[starts[i]]])
        ends[path[-1]] = ids[starts[i]:starts[i + 1]]
        size.update(zip(path[1:], rows["sizes"].iat[starts[i]]))
        if i in (0, distinct - 1):
            keys.update(zip(path, _path_keys(paths[starts[i]])))
    count = len(tree.code)
    members, children, leaves, saved = ([0] * count for _ in range(4))
    least = [np.iinfo(np.int64).max] * count
    for node in reversed(range(count)):
        own = ends.get(node, ())
        members[node] += len(own)
        least[node] = min([least[node], *own[:1]])
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * size[node]
        if node:
            above = tree.parent[node]
            members[above] += members[node]
            children[above] += node not in keys
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            least[above] = min(least[above], least[node])
    grown = {tree.parent[node] for node in range(1, count)}
    parents = [tree.parent[node] for node in range(count)]
    return pd.DataFrame({
        "shard": shard, "key": [keys.get(node) for node in range(count)],
        "parent_key": [keys.get(above) if node else None for node, above in enumerate(parents)],
        "conv_id": least, "depth": tree.depth, "parent_conv_id": [least[above] for above in parents],
        "boundary": [node in keys for node in range(count)], "n_convs": members, "n_children": children,
        "leaf": [node not in grown for node in range(count)], "n_leaves": leaves, "bytes": [size[node] for node in range(count)],
        "saved_bytes": saved, "ends": [np.asarray(ends.get(node, ()), np.int64) for node in range(count)]})


def _nodes_of_partitions(size: int):
    """Cuts sorted partitions into shards of ``size`` conversations, whatever the size of their batches."""
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, waiting = TaskContext.get().partitionId() << 32, pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True)
            while len(waiting) >= size:
                yield _shard_nodes(shard, waiting[:size])
                shard, waiting = shard + 1, waiting[size:].reset_index(drop=True)
        if len(waiting):
            yield _shard_nodes(shard, waiting)

    return nodes


def _merged(parts: DataFrame) -> DataFrame:
    """One row for each boundary node from its rows in all shards that have it."""
    shards = Window.partitionBy("key").orderBy("shard")
    going_on = parts.withColumns({"again": F.lag("shard").over(shards).isNotNull(), "was_leaf": F.lag("leaf").over(shards)})
    # What a shard counted again: all nodes it shares with the shard before lie on one path.
    below = Window.partitionBy("shard", "again").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counted = going_on.withColumns({
        "bytes_again": F.when(F.col("again"), F.sum("bytes").over(below)).otherwise(0),
        "leaves_again": F.when(F.col("again"), F.max(F.col("was_leaf").cast("int")).over(below)).otherwise(0)})
    return counted.groupBy("key").agg(
        F.first("parent_key", ignorenulls=True).alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum(F.col("n_leaves") - F.col("leaves_again")).alias("n_leaves"),
        F.sum(F.col("saved_bytes") + F.col("bytes_again")).alias("saved_bytes"))


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None, shard: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and which conversations end at each.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` may name further conversations
    without any turn. A node is named by its smallest member and its depth.

    Nodes: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` and
    ``saved_bytes`` (text that members after the first need not send again, over the whole subtree).
    Ends: ``conv_id``, ``depth``, ``piece`` and ``members``, ascending over all pieces of a node.
    """
    ship_package(conversations.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    turns = conversations.select("conv_id", F.struct(
        F.col("turn").isNotNull(), "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    if ids is not None:
        turns = turns.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    paths = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list("t")).alias("t"))
    paths = paths.select("conv_id", F.transform("t", lambda t: t["digest"]).alias("turns"), F.transform("t", lambda t: t["size"]).alias("sizes"))
    placed = paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = materialize(placed.mapInPandas(_nodes_of_partitions(shard), NODE), "prefix_nodes")
    boundary = nodes.filter("boundary")
    merged = materialize(_merged(boundary), "boundary_nodes")
    named = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    children = merged.filter("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    inner = (nodes.filter("not boundary").join(named, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns))
    outer = (merged.join(named, "parent_key", "left").join(children, "key", "left").withColumns({
        "parent_conv_id": F.col("above"), "n_children": F.col("n_children") + F.coalesce("more", F.lit(0))}).select(*columns))
    names = merged.select("key", F.col("conv_id").alias("merged_id"))
    ends = nodes.filter(F.size("ends") > 0).join(names, "key", "left").select(
        F.coalesce("merged_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("piece"), F.col("ends").alias("members"))
    return inner.unionByName(outer), ends
