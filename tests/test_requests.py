"""As-of placement of requests on bars, against a brute-force scan."""

import datetime as dt
import random

from kairos.params import SearchParams
from kairos.plans.requests import asof_bars, request_signal_scan, request_symbol_resolution
from kairos.plans.search import signal_cycle
from kairos.sources.tables import SCHEMAS
from tests.helpers import t

BARS = "symbol string, close_time timestamp, query_ts timestamp, n long"
REQS = "request_id long, symbol string, as_of timestamp"


def _brute(bars, reqs):
    out = {}
    for rid, sym, as_of in reqs:
        cands = [b for b in bars if b[0] == sym and (as_of is None or b[1] <= as_of)]
        out[rid] = max(cands, key=lambda b: b[1])[3] if cands else None
    return out


def _check(spark, bars, reqs, slot_seconds=4 * 3600):
    got = asof_bars(spark.createDataFrame(reqs, REQS), spark.createDataFrame(bars, BARS),
                    slot_seconds=slot_seconds).collect()
    assert len(got) == len(reqs)
    assert {r.request_id: (r.bar.n if r.bar is not None else None) for r in got} == _brute(bars, reqs)


def test_boundaries_gaps_and_open_ends(spark):
    h = dt.timedelta(hours=1)
    closes = [t(1, 4), t(1, 8), t(1, 12), t(3, 0), t(3, 4)]       # a gap of a day and a half
    bars = [("A", c, c - 4 * h, i) for i, c in enumerate(closes)]
    bars += [("B", t(2, 5, 17), t(2, 1, 17), 10), ("B", t(2, 6, 2), t(2, 2, 2), 11)]  # off-slot closes
    reqs = [(1, "A", t(1, 4)), (2, "A", t(1, 3, 59)), (3, "A", t(1, 11, 59)), (4, "A", t(2, 9)),
            (5, "A", t(3, 4)), (6, "A", t(20)), (7, "A", None), (8, "Z", t(1, 8)), (9, "Z", None),
            (10, "B", t(2, 5, 17)), (11, "B", t(2, 6, 1)), (12, "B", t(2, 6, 2)), (13, "B", t(2, 5)),
            (14, "A", dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))]
    _check(spark, bars, reqs)


def test_random_hot_symbol(spark):
    rng = random.Random(11)
    bars, n = [], 0
    for sym in ("H", "C1", "C2"):
        c = t(1)
        for _ in range(rng.randint(5, 40)):
            c += dt.timedelta(hours=4 * rng.randint(1, 5), minutes=rng.choice([0, 0, 0, 13]))
            bars.append((sym, c, c - dt.timedelta(hours=4), n))
            n += 1
    reqs = []
    for rid in range(300):
        sym = "H" if rng.random() < 0.6 else rng.choice(["C1", "C2", "Q"])
        as_of = None if rng.random() < 0.1 else t(1) + dt.timedelta(minutes=rng.randint(-300, 60 * 24 * 30))
        reqs.append((rid, sym, as_of))
    _check(spark, bars, reqs)
    _check(spark, bars, reqs, slot_seconds=3600)


def test_requests_get_the_verdicts_of_their_cycle(spark, data_root, tmp_path):
    candles = spark.read.parquet(f"{data_root}/sf0.01/ohlcv_candles.parquet")
    candles.write.parquet(str(tmp_path / "ohlcv_candles.parquet"))
    symbol, other = [r.symbol for r in signal_cycle(spark, str(tmp_path)).orderBy("symbol").limit(2).collect()]
    as_of = dt.datetime(2024, 12, 20, 9, 30, tzinfo=dt.timezone.utc)
    asked = [(symbol, None, None), (f"  {symbol.lower()} ", None, 50), (symbol, None, 7), (symbol, as_of, 7), (other, as_of, None),
             (symbol, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), 20), (symbol, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), 20), ("NONE", None, 3)]
    asked += asked
    spark.createDataFrame([(i, s, a, k, t(1) + dt.timedelta(hours=i)) for i, (s, a, k) in enumerate(asked)],
                          SCHEMAS["analog_requests"]).write.parquet(str(tmp_path / "analog_requests.parquet"))
    got = {r.request_id: r for r in request_signal_scan(spark, str(tmp_path)).collect()}
    assert len(got) == len(asked)
    cycles = {}
    for i, (name, when, k) in enumerate(asked):
        name, key = name.strip().upper(), (when, k or 50)
        if key not in cycles:
            cycles[key] = {r.symbol: r for r in signal_cycle(spark, str(tmp_path), when, SearchParams(k=k or 50)).collect()}
        want, r = cycles[key].get(name), got[i]
        if want is None:
            assert (r.query_ts, r.regime, r.n_matches, r.win_rate, r.signal) == (None, None, 0, None, False)
            assert r.symbol == (None if name == "NONE" else name)
        else:
            assert (r.symbol, r.query_ts, r.n_matches, r.signal) == (want.symbol, want.query_ts, want.n_matches, want.signal)
            assert abs((r.expectancy or 0) - (want.expectancy or 0)) < 1e-12


def test_repeats_are_later_equal_requests(spark, tmp_path):
    rows = [(1, " a", None, None, t(3)), (2, "A", None, None, t(2)), (3, "A", None, 50, t(1)), (4, "a ", None, None, t(2)), (5, "b c", t(1), 1, t(1)), (6, "bc", t(1), 1, t(2))]
    spark.createDataFrame(rows, SCHEMAS["analog_requests"]).write.parquet(str(tmp_path / "analog_requests.parquet"))
    spark.createDataFrame([("A", *[None] * 7)], SCHEMAS["instruments"]).write.parquet(str(tmp_path / "instruments.parquet"))
    got = {r.request_id: (r.resolved, r.is_repeat) for r in request_symbol_resolution(spark, str(tmp_path)).collect()}
    assert got == {1: ("A", True), 2: ("A", False), 3: ("A", False), 4: ("A", True), 5: (None, False), 6: (None, False)}
