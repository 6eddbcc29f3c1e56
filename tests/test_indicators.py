from fractions import Fraction as Fr

from kairos.operators.indicators import add_indicators, add_labels
from kairos.params import IndicatorParams
from tests.helpers import bars_frame, close

SHORT = IndicatorParams(ema=3, change_short=1, change_long=1, momentum_short=2, momentum_long=2,
                        rsi=3, atr=3, volatility_lag=1, range_len=3, volume_sma=3, horizon=2,
                        smoothing_block=2)

ROWS = [(11, 9, 10, 100), (13, 10, 12, 80), (12, 10, 11, 120), (16, 13, 15, 0),
        (15, 11, 12, 60), (18, 12, 17, 30)]

N = None
EXPECTED = {
    "ema_200": [N, N, 11, 13, Fr(25, 2), Fr(59, 4)],
    "ema_trend": [-1, -1, -1, 1, -1, 1],
    "price_vs_ema": [N, N, 0, Fr(2, 13), Fr(-1, 25), Fr(9, 59)],
    "price_change_1": [N, Fr(1, 5), Fr(-1, 12), Fr(4, 11), Fr(-1, 5), Fr(5, 12)],
    "momentum_10": [N, N, 1, 3, 1, 2],
    "rsi_14": [N, N, N, Fr(600, 7), Fr(1200, 23), Fr(6900, 91)],
    "atr": [N, N, N, Fr(10, 3), Fr(32, 9), Fr(118, 27)],
    "volatility_change": [N, N, N, N, Fr(1, 15), Fr(11, 48)],
    "range_position": [N, N, Fr(1, 2), Fr(5, 6), Fr(1, 3), Fr(6, 7)],
    "volume_change": [N, Fr(-1, 5), Fr(1, 2), -1, N, Fr(-1, 2)],
    "volume_sma_10": [N, N, 100, Fr(200, 3), 60, 30],
    "volume_trend": [N, N, N, Fr(-1, 3), Fr(-1, 10), Fr(-1, 2)],
    "higher_highs": [0, 1, 0, 1, 0, 1],
    "lower_lows": [0, 0, 0, 0, 1, 0],
    "pv_divergence": [0, 1, 0, 1, 0, 1],
    "fwd_max_up": [Fr(3, 10), Fr(1, 3), Fr(5, 11), Fr(1, 5), N, N],
    "fwd_max_down": [0, Fr(-1, 6), 0, Fr(-4, 15), N, N],
}


def test_small_series_matches_hand_values(spark):
    # Block of 2 bars forces the smoothing carry across several blocks.
    df = add_labels(add_indicators(bars_frame(spark, ROWS), SHORT), SHORT)
    got = {r["bar_idx"]: r for r in df.collect()}
    for col, values in EXPECTED.items():
        for i, want in enumerate(values):
            value = got[i][col]
            want = None if want is None else float(want)
            assert close(value, want), (col, i, value, want)


def test_block_size_does_not_change_smoothing(spark):
    rows = [(10 + (i * 7) % 5, 8 + (i * 3) % 4, 9 + (i * 5) % 6, 50 + i) for i in range(40)]
    base = IndicatorParams(ema=5, rsi=4, atr=4, smoothing_block=256)
    a = {r["bar_idx"]: r for r in add_indicators(bars_frame(spark, rows), base).collect()}
    for block in (1, 3, 7):
        p = IndicatorParams(ema=5, rsi=4, atr=4, smoothing_block=block)
        b = {r["bar_idx"]: r for r in add_indicators(bars_frame(spark, rows), p).collect()}
        for i in a:
            for col in ("ema_200", "rsi_14", "atr"):
                assert close(a[i][col], b[i][col], 1e-12), (block, i, col)


def test_flat_prices_have_no_up_trend(spark):
    for price in (1.1, 3.3):
        rows = add_indicators(bars_frame(spark, [(price, price, price, 5.0)] * 400)).select("ema_trend", "ema_200").collect()
        assert {r.ema_trend for r in rows} == {-1}
        assert {r.ema_200 for r in rows if r.ema_200 is not None} == {price}
