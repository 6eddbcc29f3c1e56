"""Approximate nearest neighbours: a library grouped into cells, of which a query searches the near ones.

A library row in ``CELL_ROWS`` is a pivot, and every row belongs to the cell of its nearest pivot. A query visits the
cells of its nearest pivots until they hold ``pool`` times as many rows as it wants neighbours.
Distances are exact; a neighbour is missed only if its cell is not visited. Queries that find fewer than they
want this way, because most of those rows are too recent for them, are searched exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.operators.knn import knn_join

CELL_ROWS = 16
POOL = 4


@dataclass(frozen=True)
class CellIndex:
    """``rows`` is the library with its ``cell``; ``pivots`` has a row and the ``n_rows`` of each cell, named by the pivot's time."""

    rows: DataFrame
    pivots: DataFrame
    part: tuple[str, ...]


def build_cells(library: DataFrame, part: tuple[str, ...] = ("symbol", "regime")) -> CellIndex:
    """Index a library of ``part``, ``ts``, ``bar_idx`` and ``vec``."""
    first = library.groupBy(*part).agg(F.min("ts").alias("first"))
    pivots = library.join(first, list(part)).filter(
        (F.pmod(F.xxhash64("ts"), F.lit(CELL_ROWS)) == 0) | (F.col("ts") == F.col("first"))).select(*part, "ts", "bar_idx", "vec")
    own = library.select(*part, F.col("ts").alias("query_ts"), F.col("bar_idx").alias("q_bar_idx"), F.col("vec").alias("qvec"))
    nearest = knn_join(own, pivots, k=1, part=part).select(*part, F.col("ts").alias("cell"), F.col("query_ts").alias("ts"))
    rows = library.join(nearest, [*part, "ts"]).checkpoint()
    sizes = rows.groupBy(*part, F.col("cell").alias("ts")).agg(F.count(F.lit(1)).alias("n_rows"))
    return CellIndex(rows, pivots.join(sizes, [*part, "ts"]).checkpoint(), part)


def visited_cells(queries: DataFrame, index: CellIndex, k: int, pool: int = POOL) -> DataFrame:
    """``cell`` and ``n_rows`` of the cells that each query visits."""
    part = list(index.part)
    ranked = knn_join(queries.drop("k"), index.pivots, k=pool * k, part=index.part, payload=("n_rows",))
    nearer = Window.partitionBy(*part, "query_ts").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.withColumn("before", F.coalesce(F.sum("n_rows").over(nearer), F.lit(0))).filter(F.col("before") < pool * k)
            .select(*part, "query_ts", F.col("ts").alias("cell"), "n_rows"))


def approximate_knn_join(queries: DataFrame, index: CellIndex, k: int = 50, embargo: int | None = None,
                         pool: int = POOL) -> DataFrame:
    """Like ``knn_join`` with queries named by ``query_ts``: min(k, candidates) rows each, most of them the nearest."""
    part = list(index.part)
    cells = queries.join(visited_cells(queries, index, k, pool).drop("n_rows"), [*part, "query_ts"])
    found = knn_join(cells, index.rows, k=k, part=(*part, "cell"), embargo=embargo)
    best = Window.partitionBy(*part, "query_ts").orderBy("similarity_score", "ts")
    found = (found.drop("cell").withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)).checkpoint()
    whole = found.filter(F.col("rank") == k).select(*part, "query_ts")
    rest = knn_join(queries.join(whole, [*part, "query_ts"], "left_anti"), index.rows, k=k, part=index.part, embargo=embargo)
    return found.join(whole, [*part, "query_ts"], "left_semi").unionByName(rest)
