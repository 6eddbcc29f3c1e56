"""Default lengths and thresholds of the analog search.

Every operator takes these as arguments; the defaults below are the
published settings of the strategy.
"""

from __future__ import annotations

from dataclasses import dataclass

# The fourteen search features, in vector order. ema_200 and atr are kept in
# the feature table but are not searched.
FEATURES = (
    "price_change_1", "price_change_5", "volume_change", "ema_trend",
    "price_vs_ema", "momentum_10", "momentum_20", "rsi_14",
    "volatility_change", "range_position", "higher_highs", "lower_lows",
    "volume_trend", "pv_divergence",
)

# The sixteen indicator columns of the feature table, in table order.
INDICATORS = (
    "ema_200", "ema_trend", "price_vs_ema", "price_change_1", "price_change_5",
    "momentum_10", "momentum_20", "rsi_14", "atr", "volatility_change",
    "range_position", "volume_change", "volume_trend", "higher_highs",
    "lower_lows", "pv_divergence",
)

LABELS = ("fwd_max_up", "fwd_max_down")

INT_COLUMNS = ("ema_trend", "higher_highs", "lower_lows", "pv_divergence")

# Candle durations by timeframe name, in milliseconds.
TIMEFRAME_MS = {
    "1m": 60_000, "5m": 300_000, "15m": 900_000,
    "1h": 3_600_000, "4h": 14_400_000, "1d": 86_400_000,
}


@dataclass(frozen=True)
class IndicatorParams:
    """Lookback lengths of the indicators and the label horizon (in bars)."""

    ema: int = 200
    change_short: int = 1
    change_long: int = 5
    momentum_short: int = 10
    momentum_long: int = 20
    rsi: int = 14
    atr: int = 14
    volatility_lag: int = 5
    range_len: int = 10
    volume_sma: int = 10
    horizon: int = 12
    smoothing_block: int = 256


@dataclass(frozen=True)
class SearchParams:
    """Neighbour count, embargo and signal thresholds."""

    k: int = 50
    embargo: int | None = 12
    min_win_rate: float = 0.65
    min_expectancy: float = 0.01
    query_chunk: int = 2048
    library_chunk: int = 2048


BAR_WIDTH = "4h"
