"""Exact search, tie rule, embargo and verdict arithmetic on small hand-made libraries."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from kairos.operators import knn
from kairos.operators.cells import approximate_knn_join, build_cells, visited_cells
from kairos.operators.knn import knn_join
from kairos.operators.verdict import verdicts
from kairos.params import SearchParams
from tests.helpers import close, t

LIB = [  # bar_idx, regime, vec, fwd_max_up, fwd_max_down
    (0, "SHORT", [0.0, 0.0], 0.01, -0.09),
    (1, "LONG", [1.0, 0.0], 0.06, -0.01),
    (2, "SHORT", [0.0, 1.0], 0.00, -0.05),
    (3, "LONG", [0.0, 2.0], 0.04, -0.03),
    (4, "LONG", [2.0, 0.0], 0.02, -0.02),
    (5, "LONG", [3.0, 4.0], 0.10, 0.00),
]


def _library(spark):
    rows = [("S", r, t(1) + dt.timedelta(hours=4 * i), i, v, up, dn) for i, r, v, up, dn in LIB]
    return spark.createDataFrame(rows, "symbol string, regime string, ts timestamp, bar_idx long, "
                                       "vec array<double>, fwd_max_up double, fwd_max_down double")


def _query(spark, regime, vec, k, bar=100):
    return spark.createDataFrame([("S", regime, t(20), bar, vec, k)],
                                 "symbol string, regime string, query_ts timestamp, q_bar_idx long, "
                                 "qvec array<double>, k int")


def _search(spark, regime, vec, k, embargo=None, bar=100, chunks=(256, 2048)):
    m = knn_join(_query(spark, regime, vec, k, bar), _library(spark), k=k, part=("symbol", "regime"),
                 embargo=embargo, payload=("fwd_max_up", "fwd_max_down"),
                 query_chunk=chunks[0], library_chunk=chunks[1])
    return sorted(m.collect(), key=lambda r: r["rank"])


@pytest.mark.parametrize("chunks", [(256, 2048), (1, 1), (2, 3)])
def test_nearest_first_with_earlier_ts_winning_ties(spark, chunks):
    got = _search(spark, "LONG", [0.0, 0.0], 3, chunks=chunks)
    assert [r["bar_idx"] for r in got] == [1, 3, 4]
    assert [r["similarity_score"] for r in got] == [1.0, 4.0, 4.0]
    assert [r["bar_idx"] for r in _search(spark, "LONG", [0.0, 0.0], 2, chunks=chunks)] == [1, 3]


def test_fewer_candidates_than_k_are_not_padded(spark):
    assert len(_search(spark, "LONG", [0.0, 0.0], 10)) == 4


def test_embargo_excludes_recent_bars(spark):
    got = _search(spark, "LONG", [0.0, 0.0], 10, embargo=12, bar=15)
    assert [r["bar_idx"] for r in got] == [1, 3]


def _verdict(spark, regime, vec, k):
    q = _query(spark, regime, vec, k)
    m = knn_join(q, _library(spark), k=k, part=("symbol", "regime"),
                 payload=("fwd_max_up", "fwd_max_down"))
    keys = ["symbol", "regime", "query_ts"]
    return verdicts(q.select(*keys), m, keys, SearchParams()).collect()[0]




def test_verdict_long_three(spark):
    v = _verdict(spark, "LONG", [0.0, 0.0], 3)
    assert v["n_matches"] == 3 and close(v["win_rate"], 2 / 3)
    assert close(v["expectancy"], 0.02) and close(v["avg_rr"], 2.0) and v["signal"] is True


def test_zero_drawdown_gives_zero_ratio(spark):
    v = _verdict(spark, "LONG", [3.0, 4.0], 1)
    assert close(v["avg_rr"], 0.0)


def test_falls_never_count_as_wins(spark):
    v = _verdict(spark, "SHORT", [0.0, 0.0], 2)
    assert close(v["win_rate"], 0.0) and close(v["expectancy"], -0.07) and v["signal"] is False


def test_query_without_matches_keeps_a_row(spark):
    q = _query(spark, "NONE", [0.0, 0.0], 5)
    m = knn_join(q, _library(spark), k=5, part=("symbol", "regime"), payload=("fwd_max_up", "fwd_max_down"))
    keys = ["symbol", "regime", "query_ts"]
    v = verdicts(q.select(*keys), m, keys).collect()[0]
    assert v["n_matches"] == 0 and v["win_rate"] is None and v["signal"] is False


def test_thresholds_are_strict(spark):
    from pyspark.sql import functions as F
    from kairos.operators.verdict import verdict_columns
    df = spark.createDataFrame([(20, 13, 0.02, -0.01), (10, 10, 0.01, -0.5)],
                               "n_matches long, _wins long, avg_profit double, avg_drawdown double")
    rows = df.select("*", *verdict_columns()).collect()
    assert rows[0]["win_rate"] == 0.65 and rows[0]["signal"] is False
    assert rows[1]["expectancy"] == 0.01 and rows[1]["signal"] is False


def _random_side(spark, n_lib, n_q, dims=14, seed=7):
    """Made-up vectors near a three-dimensional plane, plus noise, for one symbol."""
    import numpy as np
    rng = np.random.default_rng(seed)
    basis = rng.normal(size=(3, dims))
    pts = rng.normal(size=(n_lib + n_q, 3)) @ basis + 0.05 * rng.normal(size=(n_lib + n_q, dims))
    lib = [("S", "LONG", t(1) + dt.timedelta(hours=4 * i), i, [float(x) for x in pts[i]])
           for i in range(n_lib)]
    qs = [("S", "LONG", t(1) + dt.timedelta(hours=4 * (n_lib + j)), n_lib + j,
           [float(x) for x in pts[n_lib + j]]) for j in range(n_q)]
    lib_df = spark.createDataFrame(lib, "symbol string, regime string, ts timestamp, bar_idx long, "
                                        "vec array<double>")
    q_df = spark.createDataFrame(qs, "symbol string, regime string, query_ts timestamp, q_bar_idx long, "
                                     "qvec array<double>")
    return q_df, lib_df


def test_approximate_search_keeps_counts_exact_distances_and_recall(spark):
    q, lib = _random_side(spark, 3000, 12)
    early = q.limit(2).selectExpr("symbol", "regime", "query_ts + interval 9 years AS query_ts", "40L AS q_bar_idx", "qvec")
    q = q.unionByName(early).checkpoint()
    exact = {(r["query_ts"], r["ts"]): r["similarity_score"] for r in knn_join(q, lib, k=50, part=("symbol", "regime"), embargo=12).collect()}
    index = build_cells(lib)
    approx = approximate_knn_join(q, index, k=50, embargo=12).collect()
    assert len(approx) == len(exact) == 12 * 50 + 2 * 29
    per_query = {}
    for r in approx:
        per_query.setdefault(r["query_ts"], []).append(r["rank"])
    assert sorted(map(len, per_query.values())) == [29] * 2 + [50] * 12
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_query.values())
    hits = [(r["query_ts"], r["ts"]) in exact for r in approx]
    assert sum(hits) / len(hits) >= 0.9
    for r in approx:
        if (r["query_ts"], r["ts"]) in exact:
            assert close(r["similarity_score"], exact[(r["query_ts"], r["ts"])])
    searched = visited_cells(q, index, 50).groupBy("query_ts").agg({"n_rows": "sum"}).collect()
    assert index.rows.count() == 3000 and max(r[1] for r in searched) < 1000


def test_search_sorts_only_the_nearest_rows(monkeypatch):
    rng, widths, argsort = np.random.default_rng(3), [], np.argsort
    # Few distinct distances, so that many are equal, and rows with fewer finite ones than asked for.
    dist = rng.integers(0, 6, (80, 300)).astype(float)
    dist[:20, 4:] = np.inf
    expected = argsort(dist, axis=1, kind="stable")[:, :50]
    monkeypatch.setattr(np, "argsort", lambda a, **options: widths.extend(np.shape(a)[1:]) or argsort(a, **options))
    queries = pd.DataFrame({"symbol": "A", "query_ts": range(80), "q_bar_idx": 400, "qvec": [np.array([float(i % 7)]) for i in range(80)], "_kq": 50})
    library = pd.DataFrame({"symbol": "A", "ts": range(300), "bar_idx": range(300), "vec": [np.array([float(i % 5)]) for i in range(300)]})
    names = ["symbol", "query_ts", "_k", "ts", "bar_idx", "similarity_score"]
    found = knn._kernel_factory(["symbol"], ["query_ts"], [], 12, names, [])(queries, library)
    assert len(found) == 80 * 50 and widths == [50]
    assert (knn._nearest(dist, 50) == expected).all() and (knn._nearest(dist, 300) == argsort(dist, axis=1, kind="stable")).all()
