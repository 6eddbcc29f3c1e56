"""The tree of conversation openings against its definition. All chat turns are made up for these tests."""

import random
from collections import Counter, defaultdict

import pytest

from kairos.llm.prefix_tree import TernaryTree, medians_first, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def by_definition(turns):
    """Nodes and ends of a dict of conversations, each a list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(turns):
        path = tuple(turns[conv_id])
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    under = lambda path: [p for p in members if p[:len(path)] == path]
    saved = lambda path: (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = {(ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path],
              sum(not children[p] for p in under(path)), sum(map(saved, under(path)))) for path, ids in members.items()}
    return nodes, {(members[path][0], len(path)): ids for path, ids in ends.items()}


def result(nodes, ends):
    found = defaultdict(list)
    for row in ends.orderBy("piece").collect():
        found[row["conv_id"], row["depth"]] += row["members"]
    return {tuple(row) for row in nodes.collect()}, dict(found)


@pytest.mark.parametrize("shard", [1, 3, 50, 4096])
def test_equals_definition_however_shards_are_cut(spark, shard):
    rng = random.Random(11)
    turns = {i: [("user", "é" * rng.randint(1, 2)) for _ in range(rng.randint(0, 5))] for i in range(1, 120)}
    turns |= {i: [("user", "Hi"), ("assistant", "Hello")] for i in range(200, 260)}
    rows = [(i, place, *turn) for i, path in turns.items() for place, turn in enumerate(path)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in turns], "conv_id long")
    assert result(*prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, shard)) == by_definition(turns)


def test_tree_stays_shallow():
    tree = TernaryTree()
    assert sorted(medians_first(1000)) == list(range(1000))
    for code in medians_first(1000):
        tree.insert([code])
    depth = {tree.longer[0]: 1}
    for node in range(1, 1001):
        for child in (tree.low[node], tree.high[node]):
            depth[child] = depth[node] + 1
    assert max(depth.values()) <= 11


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, 0, "user", "a", 1), (1, 0, "user", "a", 1), (None, 0, "user", "a", 1), (2, 5, "", "", 1),
            (3, 1, "user", "word " * 100_000, 1)] + [(4, i, "user", "b", 1) for i in range(3000)]
    turns = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")], 3: [("user", "word " * 100_000)]}
    nodes, ends = result(*prefix_tree(spark.createDataFrame(rows, SCHEMA + ", depth int")))
    expected, expected_ends = by_definition(turns)
    assert {node for node in nodes if node[0] in (2, 3) or node[0] == 1 and node[1]} == {node for node in expected if node[1]}
    assert ends[4, 3000] == [4] and len(nodes) == len(expected) + 3000
    nodes, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
