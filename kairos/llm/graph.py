"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.tables import materialize


def _star(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and the node.

    With ``smaller_only`` a node gathers its smaller neighbours, otherwise it
    hands on its larger ones. The least neighbour comes from a partial aggregate
    and a join, so a node with very many links is no task of its own.
    """
    both = links if smaller_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = both.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
        out = moved.union(least.select("a", F.col("least").alias("b")))
    else:
        out = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.filter(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every linked node but the roots; the root is the component's least node.

    ``links`` has two columns of one type. Alternates large-star and small-star
    steps until nothing changes; the number of steps grows with the logarithm of
    the longest chain. Links of a node to itself and nulls are ignored.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        edges = materialize(_star(_star(edges, False), True), "links")
