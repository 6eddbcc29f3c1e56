"""Regime runs and transitions against a plain loop over small bar series."""

import datetime as dt
import random

from kairos.operators.regimes import regime_runs, regime_transitions
from tests.helpers import t

SCHEMA = "symbol string, ts timestamp, bar_idx long, ema_200 double, ema_trend int"


def _frame(spark, series):
    """series: {symbol: [trend or None (warm-up, no average)]}, one bar per 4 hours."""
    rows = []
    for symbol, trends in series.items():
        for i, trend in enumerate(trends):
            ema = None if trend is None else 100.0
            rows.append((symbol, t(1) + dt.timedelta(hours=4 * i), i, ema, -1 if trend is None else trend))
    return spark.createDataFrame(rows, SCHEMA)


def _loop_runs(series):
    out = {}
    for symbol, trends in series.items():
        runs = []
        for trend in trends:
            if trend is None:
                continue
            regime = "LONG" if trend == 1 else "SHORT"
            if runs and runs[-1][0] == regime:
                runs[-1][1] += 1
            else:
                runs.append([regime, 1])
        out[symbol] = runs
    return out


def _loop_report(series):
    rep = {}
    for symbol, runs in _loop_runs(series).items():
        for no, (regime, n) in enumerate(runs, start=1):
            r = rep.setdefault((symbol, regime), {"n_runs": 0, "n_bars": 0, "max": 0, "flips": 0,
                                                  "current": False})
            r["n_runs"] += 1
            r["n_bars"] += n
            r["max"] = max(r["max"], n)
            r["flips"] += int(no > 1)
            r["current"] = r["current"] or no == len(runs)
    return rep


def _check(spark, series):
    df = _frame(spark, series)
    expected = _loop_runs(series)
    got = {}
    for row in regime_runs(df).orderBy("symbol", "run_no").collect():
        got.setdefault(row.symbol, []).append([row.regime, row.n_bars])
    assert got == {s: r for s, r in expected.items() if r}
    rep = _loop_report(series)
    rows = regime_transitions(df).collect()
    assert len(rows) == len(rep)
    for row in rows:
        r = rep[(row.symbol, row.regime)]
        assert (row.n_runs, row.n_bars, row.max_run_bars, row.flips_in, row.current) == \
            (r["n_runs"], r["n_bars"], r["max"], r["flips"], r["current"])
        assert abs(row.avg_run_bars - r["n_bars"] / r["n_runs"]) < 1e-12


def test_runs_skip_warm_up_and_count_flips(spark):
    _check(spark, {
        "A": [None, None, 1, 1, -1, 1, 1, 1, -1, -1],
        "B": [None, -1, -1, -1],          # one open run, no flip
        "C": [1, -1, 1, -1, 1],           # a flip on every bar
        "D": [None, None],                # warm-up only: no runs
    })


def test_random_series_match_loop(spark):
    rng = random.Random(7)
    series = {}
    for s in range(5):
        warm = rng.randint(0, 5)
        series[f"S{s}"] = [None] * warm + [rng.choice([1, -1, 1]) for _ in range(rng.randint(1, 60))]
    _check(spark, series)
