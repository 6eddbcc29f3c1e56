"""Exact k-nearest-neighbour join by squared Euclidean distance.

Queries and library rows are matched within a partition key (symbol, and
optionally regime), optionally only against library bars at least
``embargo`` bars older than the query. Equal distances go to the earlier
library ``ts``; with fewer candidates than k, fewer rows come back.

Plan: both sides are cut into chunks along ``bar_idx`` (queries of
``query_chunk`` bars, library of ``library_chunk`` bars). A small table of
chunk pairs that can hold a candidate drives the fan-out; each
(query chunk, library chunk) group is scored with numpy inside one task and
returns only its k best per query. A final window keeps the k best per query
across chunks. No group holds more than one query chunk and one library
chunk, so a long or hot series spreads over many tasks, and no pair row is
ever materialised in Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.session import ship_package


CACHED_QUERIES = 32


def _squared(q: np.ndarray, lib: np.ndarray) -> np.ndarray:
    """Sum of squared differences, accumulated feature by feature in order.

    Few queries at a time, so that their distances stay in the processor's cache.
    """
    dist = np.zeros((q.shape[0], lib.shape[0]))
    columns = np.ascontiguousarray(lib.T)
    for start in range(0, len(q), CACHED_QUERIES):
        part = dist[start:start + CACHED_QUERIES]
        for values, column in zip(q[start:start + CACHED_QUERIES].T, columns):
            diff = values[:, None] - column
            diff *= diff
            part += diff
    return dist


def _distances(qpdf: pd.DataFrame, q: np.ndarray, lib: np.ndarray) -> np.ndarray:
    """Distances of every query under its own metric (see :func:`knn_join`)."""
    if "metric" not in qpdf:
        return _squared(q, lib)
    dist = np.empty((len(q), len(lib)))
    for rows in qpdf.groupby("metric").indices.values():
        mean, scale, dims = (qpdf[c].iat[rows[0]] if c in qpdf else None for c in ("mean", "scale", "dims"))
        own, other = q[rows], lib
        if mean is not None:
            own, other = (own - mean) / scale, (lib - mean) / scale
        dist[rows] = _squared(own, other) if dims is None else _squared(own[:, dims], other[:, dims])
    return dist


def _nearest(dist: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` least values of each row in order, equal values by position; only these are sorted."""
    farthest = np.partition(dist, k - 1, axis=1)[:, k - 1:k]
    near = dist <= farthest
    tied = np.flatnonzero(near.sum(axis=1) > k)
    if len(tied):
        # Of the values that equal the k-th, the first ones fill up the row.
        below, equal = dist[tied] < farthest[tied], dist[tied] == farthest[tied]
        near[tied] = below | (equal & (equal.cumsum(axis=1) <= k - below.sum(axis=1, keepdims=True)))
    found = np.nonzero(near)[1].reshape(len(dist), k)
    by_distance = np.argsort(np.take_along_axis(dist, found, axis=1), axis=1, kind="stable")
    return np.take_along_axis(found, by_distance, axis=1)


def _kernel_factory(part, qkeys, payload, embargo, out_cols, ties):
    def kernel(qpdf: pd.DataFrame, lpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or lpdf.empty:
            return pd.DataFrame({c: [] for c in out_cols})
        lpdf = lpdf.sort_values(["ts", *ties], kind="stable").reset_index(drop=True)
        q = np.stack(qpdf["qvec"].to_numpy()).astype(np.float64)
        lib = np.stack(lpdf["vec"].to_numpy()).astype(np.float64)
        mask = np.zeros((q.shape[0], lib.shape[0]), dtype=bool)
        if embargo is not None:
            qbar = qpdf["q_bar_idx"].to_numpy()
            lbar = lpdf["bar_idx"].to_numpy()
            mask = lbar[None, :] + embargo > qbar[:, None]
        kq = qpdf["_kq"].to_numpy().astype(np.int64)
        dist = _distances(qpdf, q, lib)
        dist[mask | np.isnan(dist)] = np.inf
        kmax = int(min(max(kq.max(), 0), lib.shape[0]))
        if kmax == 0:
            return pd.DataFrame({c: [] for c in out_cols})
        order = _nearest(dist, kmax)
        best = np.take_along_axis(dist, order, axis=1)
        keep = np.isfinite(best) & (np.arange(kmax)[None, :] < kq[:, None])
        qi, pos = np.nonzero(keep)
        li = order[qi, pos]
        out = {}
        for c in part + qkeys:
            out[c] = qpdf[c].to_numpy()[qi]
        out["_k"] = kq[qi]
        out["ts"] = lpdf["ts"].to_numpy()[li]
        out["bar_idx"] = lpdf["bar_idx"].to_numpy()[li]
        out["similarity_score"] = best[qi, pos]
        for c in payload:
            out[c] = lpdf[c].to_numpy()[li]
        return pd.DataFrame(out, columns=out_cols)
    return kernel


def knn_join(queries: DataFrame, library: DataFrame, k: int = 50,
             part: tuple[str, ...] = ("symbol",), embargo: int | None = None,
             qkeys: tuple[str, ...] = ("query_ts",), payload: tuple[str, ...] = (),
             query_chunk: int = 2048, library_chunk: int = 2048,
             ties: tuple[str, ...] = ()) -> DataFrame:
    """k nearest library rows per query.

    queries: ``part`` + ``qkeys`` + ``q_bar_idx`` + ``qvec`` (+ optional int ``k``).
    library: ``part`` + ``ts`` + ``bar_idx`` + ``vec`` + ``payload``.
    Returns ``part`` + ``qkeys`` + ``rank`` (from 1) + ``ts``, ``bar_idx``,
    ``similarity_score`` and the payload columns.

    Queries may carry a ``metric`` of their own, named by a string: ``mean`` and ``scale``
    (both sides are scaled by them) and ``dims`` (positions of the features to compare).
    ``ties`` names payload columns that order equal distances at equal ``ts``. Sides that come
    with a chunk number in ``_qc`` or ``_lc`` keep it.
    """
    ship_package(queries.sparkSession)
    part, qkeys, payload = list(part), list(qkeys), list(payload)
    if set(part) & set(qkeys):
        raise ValueError("query keys must not repeat partition columns")
    if "k" not in queries.columns:
        queries = queries.withColumn("k", F.lit(k))
    metric = [c for c in ("metric", "mean", "scale", "dims") if c in queries.columns and c not in qkeys]
    q = (queries.filter(F.col("qvec").isNotNull())
         .select(*part, *qkeys, *metric, "q_bar_idx", "qvec", F.col("k").cast("int").alias("_kq"),
                 "_qc" if "_qc" in queries.columns else F.floor(F.col("q_bar_idx") / query_chunk).alias("_qc")))
    lib = library.select(*part, "ts", "bar_idx", "vec", *payload,
                         "_lc" if "_lc" in library.columns else F.floor(F.col("bar_idx") / library_chunk).alias("_lc"))
    qchunks = q.groupBy(*part, "_qc").agg(F.max("q_bar_idx").alias("_qmax"))
    lchunks = lib.groupBy(*part, "_lc").agg(F.min("bar_idx").alias("_lmin"))
    pairs = qchunks.join(lchunks, part)
    if embargo is not None:
        pairs = pairs.filter(F.col("_lmin") + F.lit(embargo) <= F.col("_qmax"))
    pairs = pairs.select(*part, "_qc", "_lc")
    # Fresh attribute ids: both sides often come from one lineage.
    q_side = q.join(pairs, part + ["_qc"])
    q_side = q_side.select(*[F.col(c).alias(c) for c in q_side.columns])
    l_side = lib.join(pairs, part + ["_lc"])
    l_side = l_side.select(*[F.col(c).alias(c) for c in l_side.columns])

    qfields = {f.name: f for f in queries.schema.fields}
    lfields = {f.name: f for f in library.schema.fields}
    out_fields = [T.StructField(c, qfields[c].dataType) for c in part + qkeys]
    out_fields += [T.StructField("_k", T.IntegerType())]
    out_fields += [T.StructField("ts", T.TimestampType()), T.StructField("bar_idx", T.LongType()),
                   T.StructField("similarity_score", T.DoubleType())]
    out_fields += [T.StructField(c, lfields[c].dataType) for c in payload]
    schema = T.StructType(out_fields)
    kernel = _kernel_factory(part, qkeys, payload, embargo, [f.name for f in out_fields], list(ties))
    keys = part + ["_qc", "_lc"]
    partial = (q_side.groupBy(*keys).cogroup(l_side.groupBy(*keys))
               .applyInPandas(kernel, schema))
    w = Window.partitionBy(*part, *qkeys).orderBy("similarity_score", "ts", *ties)
    ranked = (partial.withColumn("rank", F.row_number().over(w).cast("int"))
              .filter(F.col("rank") <= F.col("_k")))
    return ranked.select(*part, *qkeys, "rank", "ts", "bar_idx", "similarity_score", *payload)
