"""Backtests and cross-symbol search against plain loops over made-up price series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kairos.params import FEATURES, SearchParams
from kairos.plans import backtests, search
from kairos.plans.stages import features_of_bars
from tests.helpers import close, t

SMALL = SearchParams(k=5, min_win_rate=0.5, min_expectancy=0.0, query_chunk=100, library_chunk=64)


def _series(symbol, n, seed, start=0):
    rng = np.random.default_rng(seed)
    price = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, n)))
    rows = []
    for i in range(n):
        high, low = price[i] * (1 + rng.random() / 50), price[i] * (1 - rng.random() / 50)
        rows.append((symbol, t(1) + dt.timedelta(hours=4 * (i + start)), i, float(price[i]), float(high), float(low), float(price[i]), float(rng.integers(1, 99))))
    return rows


SCHEMA = "symbol string, ts timestamp, bar_idx long, open double, high double, low double, close double, volume double"


@pytest.fixture(scope="module")
def bars():
    # B repeats A's prices, so that candidates of both symbols tie.
    a = _series("A", 520, 1)
    return a + [("B", *row[1:]) for row in a] + _series("C", 330, 2, start=150) + _series("D", 205, 3, start=300)


@pytest.fixture(scope="module")
def feature_df(spark, bars):
    return features_of_bars(spark.createDataFrame(bars, SCHEMA)).checkpoint()


@pytest.fixture(scope="module")
def rows(feature_df):
    found = feature_df.toPandas().sort_values(["symbol", "bar_idx"]).reset_index(drop=True)
    found["x"] = [np.array([row[c] for c in FEATURES], float) for _, row in found.iterrows()]
    return found


def _verdict(matches, p):
    """win_rate, expectancy, avg_rr and signal of (fwd_max_up, fwd_max_down) pairs."""
    if not matches:
        return None, None, None, False
    up, down = (float(np.mean(side)) for side in zip(*matches))
    rate = np.mean([u > abs(d) for u, d in matches])
    expectancy = rate * up + (1 - rate) * down
    return rate, expectancy, abs(up / down) if down else 0.0, bool(rate > p.min_win_rate and expectancy > p.min_expectancy)


def _scaler(vectors):
    scale = np.std(vectors, axis=0)
    return np.mean(vectors, axis=0), np.where(np.ptp(vectors, axis=0) == 0, 1.0, scale)


def test_walk_forward_uses_only_what_was_known(feature_df, rows):
    got = {(r.symbol, r.query_ts.replace(tzinfo=dt.timezone.utc)): r for r in backtests.walk_forward_verdicts(feature_df, SMALL).collect()}
    gold = rows[rows.is_gold]
    assert len(got) == len(gold)
    later = rows.groupby("symbol").ts.shift(-12)
    seen = 0
    for _, q in gold.iloc[::7].iterrows():
        month = q.ts.replace(day=1, hour=0)
        library = gold[(gold.symbol == q.symbol) & (later[gold.index] + pd.Timedelta(hours=4) <= month)]
        r = got[q.symbol, q.ts.to_pydatetime().replace(tzinfo=dt.timezone.utc)]
        assert r.n_library == len(library)
        best = []
        if len(library):
            mean, scale = _scaler(np.stack(library.x))
            same = library[library.regime == q.regime]
            order = sorted((float((((x - q.x) / scale) ** 2).sum()), ts, up, down)
                           for x, ts, up, down in zip(same.x, same.ts, same.fwd_max_up, same.fwd_max_down))
            best = [(up, down) for _, _, up, down in order[:SMALL.k]]
        want = _verdict(best, SMALL)
        assert r.n_matches == len(best) and r.signal == want[3]
        assert all(close(a, b) for a, b in zip((r.win_rate, r.expectancy, r.avg_rr), want)), (r, want)
        seen += len(best) > 0
    assert seen > 20


def test_later_bars_change_no_row_of_the_walk_forward_backtest(spark, bars, feature_df):
    fewer = features_of_bars(spark.createDataFrame([b for b in bars if b[2] < 400], SCHEMA))
    columns = ["symbol", "query_ts", "regime", "n_library", "n_matches", "signal", "round(win_rate, 9)", "round(expectancy, 9)"]
    before = {tuple(r) for r in backtests.walk_forward_verdicts(fewer, SMALL).selectExpr(*columns).collect()}
    after = {tuple(r) for r in backtests.walk_forward_verdicts(feature_df, SMALL).selectExpr(*columns).collect()}
    assert before and before < after


def _summary(verdict_rows, rows):
    own = rows.set_index(["symbol", "ts"])
    hits = [own.loc[r.symbol, pd.Timestamp(r.query_ts)] for r in verdict_rows if r.signal]
    if not hits:
        return 0, None, None, None
    return (len(hits), np.mean([h.fwd_max_up > abs(h.fwd_max_down) for h in hits]),
            np.mean([h.fwd_max_up for h in hits]), np.mean([h.fwd_max_down for h in hits]))


def test_sweep_equals_single_backtests(feature_df, rows):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in backtests.sweep(feature_df, (3, 400), (0.5, 0.99), (0.0,), SMALL).collect()}
    assert len(got) == 4
    for (k, rate, expectancy), found in got.items():
        p = SearchParams(k=k, min_win_rate=rate, min_expectancy=expectancy)
        want = _summary(search.backtest_verdicts(feature_df, p).collect(), rows)
        assert all(close(a, b) for a, b in zip(found, want)), (k, rate, found, want)


def test_feature_sets(spark, feature_df, rows):
    sets = {"every": FEATURES[::-1], "one": ("rsi_14",)}
    got = {r.feature_set: r for r in backtests.compare_feature_sets(feature_df, sets, SMALL).collect()}
    assert got["every"].n_bars == got["one"].n_bars == rows.is_gold.sum() and got["one"].n_features == 1
    at = FEATURES.index("rsi_14")
    only = feature_df.withColumn("svec", F.expr(f"array(svec[{at}])"))
    for name, frame in (("every", feature_df), ("one", only)):
        want = _summary(search.backtest_verdicts(frame, SMALL).collect(), rows)
        assert all(close(a, b) for a, b in zip(tuple(got[name])[3:], want))
    for wrong in ({"x": ()}, {"x": ("rsi_14", "rsi")}):
        with pytest.raises(ValueError):
            backtests.compare_feature_sets(feature_df, wrong)


def test_equity_curve_equals_a_loop(feature_df, rows):
    signals = feature_df.filter("is_gold AND bar_idx % 3 = 0").selectExpr("symbol", "ts AS query_ts", "regime")
    got = sorted(backtests.equity_curve(signals, feature_df).collect(), key=lambda r: (r.symbol, r.query_ts))
    closes = {(r.symbol, r.bar_idx): r.close for r in rows.itertuples()}
    want, last = [], None
    for r in rows[rows.is_gold & (rows.bar_idx % 3 == 0)].itertuples():
        if r.symbol != last:
            last, number, total, peak = r.symbol, 0, 0.0, 0.0
        outcome = closes[r.symbol, r.bar_idx + 12] / r.close - 1
        number, total = number + 1, total + outcome
        peak = max(peak, total)
        want.append((number, outcome, total, peak - total))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.signal_no == w[0] and all(close(a, b) for a, b in zip((g.outcome, g.cumulative, g.drawdown), w[1:])) and g.drawdown >= 0


@pytest.mark.parametrize("chunks", [(100, 64), (2, 2)])
def test_search_across_symbols_with_ties(feature_df, rows, chunks):
    p = SearchParams(k=5, min_win_rate=0.5, min_expectancy=0.0, query_chunk=chunks[0], library_chunk=chunks[1])
    got = {r.symbol: r for r in search.cross_symbol_verdicts(feature_df, p).collect()}
    known = rows.groupby("symbol").ts.shift(-12)
    gold = rows[rows.is_gold]
    newest = rows[rows.has_features].groupby("symbol").tail(1)
    assert set(got) == set(newest.symbol) == set("ABCD")
    assert got["D"].n_matches == got["D"].n_symbols == 0 and got["D"].signal is False
    for _, q in newest[newest.symbol != "D"].iterrows():
        same = gold[(gold.regime == q.regime) & (known[gold.index] <= q.ts)]
        order = sorted((round(float(((np.array(v) - np.array(q.svec)) ** 2).sum()), 12), ts, symbol, up, down)
                       for v, ts, symbol, up, down in zip(same.svec, same.ts, same.symbol, same.fwd_max_up, same.fwd_max_down))[:5]
        want = _verdict([row[3:] for row in order], p)
        assert (got[q.symbol].n_matches, got[q.symbol].n_symbols) == (len(order), len({row[2] for row in order}))
        assert close(got[q.symbol].expectancy, want[1]) and got[q.symbol].signal == want[3]
