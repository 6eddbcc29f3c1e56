"""Tables that jobs store: what a rewrite replaces, and what it leaves alone. All candles are made up."""

import os

import pytest

from kairos.functions.expressions import symbol_slug
from kairos.params import FEATURES
from kairos.plans import storage
from kairos.plans.stages import gold_rows, shared_features
from kairos.sources import store

CANDLES = "symbol string, timeframe string, ts timestamp, open double, high double, low double, close double, volume double"


def _files(root, slug):
    return sorted(os.listdir(f"{root}/symbol_slug={slug}/timeframe=1h"))


def test_malformed_lines_are_counted_and_left_out(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text("timestamp,open,high,low,close,volume\n2024-01-01 00:00:00,1,2,0.5,1.5,\n"
                                    "2024-01-01 01:00:00,1,2\nyesterday,1,2,0.5,1.5,7\n2024-01-01 02:00:00,1,2,0.5,1.5,much\n2024-01-01 03:00:00,1,2,3,4,5,6\n")
    scanned, report = store.scan_candle_csv(spark, str(tmp_path / "files"), "X", str(tmp_path / "lines"))
    assert [(r.symbol, r.ts.hour, r.volume) for r in scanned.collect()] == [("X", 0, None)]
    assert scanned.count() == scanned.select("close").count() == 1
    assert tuple(report.first()) == ("X", 5, 4)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    return gold_rows(shared_features(spark, data_dir)).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)


def _sorted(df):
    return df.toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)


def test_gold_table_and_outcomes_come_back_whole(spark, data_dir, gold):
    for fn in (storage.gold_table_io, storage.outcomes_table_io, storage.gold_table_csv):
        back = _sorted(fn(spark, data_dir))
        assert len(back) == len(gold)
        for c in back:
            assert (back[c] == gold[c]).all(), (fn.__name__, c)


def test_stored_scaler_and_library_scale_like_the_search(spark, data_dir, gold):
    scaler = storage.scaler_table_io(spark, data_dir).toPandas()
    assert sorted(zip(scaler.symbol, scaler.pos)) == [(s, i) for s in sorted(set(gold.symbol)) for i in range(len(FEATURES))]
    symbol = gold.symbol[0]
    own = gold[gold.symbol == symbol]
    for row in scaler[scaler.symbol == symbol].itertuples():
        assert FEATURES[row.pos] == row.feature and abs(row.mean - own[row.feature].mean()) < 1e-9 * max(1, abs(row.mean))
        assert abs(row.scale - (own[row.feature].std(ddof=0) or 1)) < 1e-9 * max(1, row.scale)
    library = _sorted(storage.regime_library_io(spark, data_dir))
    long = gold[gold.ema_trend == 1].reset_index(drop=True)
    assert set(library.regime) == {"LONG"} and len(library) == len(long)
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(library.vec, long.svec))
