"""The backfill plan against a plain loop, and the gold table's way through CSV. All rows are made up."""

import datetime as dt
import random

import pytest

from kairos.operators.backfill import backfill_requests
from kairos.sources.store import GOLD_SCHEMA, read_exact_csv, write_exact_csv
from tests.helpers import t

SCHEMA = "symbol string, timeframe string, ts timestamp, close double, volume double, fetched_at timestamp"


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_requests_equal_a_plain_loop(spark, size):
    rng, rows, faults = random.Random(size), [], {}
    for name, minutes in (("A", 1), ("B", 5), ("C", 60)):
        at, slots = rng.randrange(50), {}
        while len(slots) < 400:
            slots[at] = rng.random() < 0.1
            at += 1 if rng.random() < 0.9 else rng.choice([2, 9, 3 * size + 5])
        step = dt.timedelta(minutes=minutes)
        for slot, bad in slots.items():
            start, kind = t(1) + slot * step, rng.randrange(3) if bad else None
            rows.append((name, f"{minutes}m" if minutes < 60 else "1h", start, None if kind == 0 else 1.0, None if kind == 1 else 1.0,
                         start + step - dt.timedelta(seconds=kind == 2)))
        faults[name] = step, [(slot, slot in slots) for slot in range(min(slots), max(slots) + 1) if slots.get(slot, True)]
    rows.append(("whole", "1d", t(3), 1.0, 1.0, t(9)))
    want = []
    for name, (step, slots) in faults.items():
        covered = -1
        for slot, present in slots:
            if slot > covered:
                covered = slot + size - 1
                want.append([name, slot, slot, 0, 0])
            want[-1][2] = slot
            want[-1][3 + present] += 1
    rng.shuffle(rows)
    ms = lambda name, slot: int((t(1) + slot * faults[name][0]).timestamp() * 1000)
    got = sorted((r.symbol, r.since_ms, r.until_ms, r.n_missing, r.n_incomplete)
                 for r in backfill_requests(spark.createDataFrame(rows, SCHEMA), size).collect())
    assert got == [(name, ms(name, first), ms(name, last), missing, incomplete) for name, first, last, missing, incomplete in want]


def test_gold_rows_survive_csv(spark, tmp_path):
    names = ["A/B", ' "x", y ', "back\\slash\\", "two\nlines\r\nand\rmore", "", '"', "\\\"", "ü€😀", ",", " ", "#x", "\t"]
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1 / 3, -0.0, None]
    fields = GOLD_SCHEMA.fields
    rows = []
    for i, name in enumerate(names):
        of = {"string": name, "timestamp": t(1) + dt.timedelta(microseconds=i), "bigint": 2**62 + i, "int": -1}
        rows.append(tuple(of.get(f.dataType.simpleString(), values[(i + k) % len(values)]) for k, f in enumerate(fields)))
    df = spark.createDataFrame(rows, GOLD_SCHEMA)
    for _ in range(2):
        write_exact_csv(df, str(tmp_path / "gold"))
    back = read_exact_csv(spark, str(tmp_path / "gold"), GOLD_SCHEMA)
    key = lambda row: repr(tuple(row))
    assert back.schema == GOLD_SCHEMA and sorted(map(key, back.collect())) == sorted(map(key, df.collect()))
