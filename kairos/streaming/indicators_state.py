"""Indicators of one symbol's bar series, continued from stored per-bar state.

Used by the streaming feature job. Definitions are those of
``kairos.operators.indicators``: the smoothers are NULL until n values
exist, start at their plain mean, then follow the recurrence. When bars
change from position p on, the smoothers restart from their stored values
at p - 1 and only rows from p on are recomputed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from kairos.params import IndicatorParams

OUTPUT = ("ema_200", "ema_trend", "price_vs_ema", "price_change_1", "price_change_5",
          "momentum_10", "momentum_20", "rsi_14", "atr", "volatility_change", "range_position",
          "volume_change", "volume_trend", "higher_highs", "lower_lows", "pv_divergence")


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.full(a.shape, np.nan)
    ok = ~np.isnan(a) & ~np.isnan(b) & (b != 0)
    out[ok] = a[ok] / b[ok] - 1.0
    return out


def _lag(x: np.ndarray, n: int) -> np.ndarray:
    out = np.full(x.shape, np.nan)
    if n < len(x):
        out[n:] = x[:-n] if n > 0 else x
    return out


def _smooth_from(x: np.ndarray, prev: np.ndarray, n: int, alpha: float, start: int, p: int) -> np.ndarray:
    """Smoothed series, keeping ``prev`` before position p and recomputing from p."""
    y = np.full(x.shape, np.nan)
    keep = min(p, len(prev), len(x))
    y[:keep] = prev[:keep]
    seed = start + n - 1
    for t in range(p, len(x)):
        if t < seed:
            continue
        if t == seed:
            y[t] = float(np.mean(x[start:seed + 1]))
        else:
            y[t] = (1.0 - alpha) * y[t - 1] + alpha * x[t]
    return y


def _rolling(x: np.ndarray, n: int, fn) -> np.ndarray:
    out = np.full(x.shape, np.nan)
    for t in range(n - 1, len(x)):
        out[t] = fn(x[t - n + 1:t + 1])
    return out


def recompute(bars: pd.DataFrame, prev: pd.DataFrame | None, p: int,
              prm: IndicatorParams = IndicatorParams()) -> pd.DataFrame:
    """Indicators for ``bars`` (sorted, positions = bar_idx), reusing ``prev``
    smoother values before position ``p``."""
    c = bars["close"].to_numpy(float)
    h = bars["high"].to_numpy(float)
    lo = bars["low"].to_numpy(float)
    v = bars["volume"].to_numpy(float)
    n = len(c)
    pc = _lag(c, 1)
    gain = np.where(np.arange(n) >= 1, np.maximum(c - pc, 0.0), np.nan)
    loss = np.where(np.arange(n) >= 1, np.maximum(pc - c, 0.0), np.nan)
    tr = np.where(np.arange(n) >= 1,
                  np.maximum.reduce([h - lo, np.abs(h - pc), np.abs(lo - pc)]), np.nan)

    def prev_col(name):
        if prev is None or name not in prev:
            return np.array([])
        return prev[name].to_numpy(float)

    # As distance from the first close, like the batch indicators: a flat series has exactly its price as average.
    ema_off = _smooth_from(c - c[:1], prev_col("_ema_off"), prm.ema, 2.0 / (prm.ema + 1), 0, p)
    ema = c[:1] + ema_off
    ag = _smooth_from(gain, prev_col("_avg_gain"), prm.rsi, 1.0 / prm.rsi, 1, p)
    al = _smooth_from(loss, prev_col("_avg_loss"), prm.rsi, 1.0 / prm.rsi, 1, p)
    atr = _smooth_from(tr, prev_col("atr"), prm.atr, 1.0 / prm.atr, 1, p)
    out = pd.DataFrame({"ts": bars["ts"].to_numpy(), "bar_idx": np.arange(n, dtype=np.int64)})
    out["ema_200"] = ema
    out["ema_trend"] = np.where(~np.isnan(ema) & (c > ema), 1, -1).astype(np.int32)
    out["price_vs_ema"] = np.where((~np.isnan(ema)) & (ema != 0), (c - ema) / np.where(ema == 0, 1, ema), np.nan)
    out["price_change_1"] = _ratio(c, _lag(c, prm.change_short))
    out["price_change_5"] = _ratio(c, _lag(c, prm.change_long))
    out["momentum_10"] = c - _lag(c, prm.momentum_short)
    out["momentum_20"] = c - _lag(c, prm.momentum_long)
    total = ag + al
    out["rsi_14"] = np.where(~np.isnan(total) & (total != 0), 100.0 * ag / np.where(total == 0, 1, total), np.nan)
    out["atr"] = atr
    out["volatility_change"] = _ratio(atr, _lag(atr, prm.volatility_lag))
    lo_n = _rolling(lo, prm.range_len, np.min)
    hi_n = _rolling(h, prm.range_len, np.max)
    rng = hi_n - lo_n
    out["range_position"] = np.where(~np.isnan(rng) & (rng != 0), (c - lo_n) / np.where(rng == 0, 1, rng), np.nan)
    out["volume_change"] = _ratio(v, _lag(v, 1))
    sma = _rolling(v, prm.volume_sma, np.mean)
    out["volume_trend"] = _ratio(sma, _lag(sma, 1))
    out["higher_highs"] = np.where(h > _lag(h, 1), 1, 0).astype(np.int32)
    out["lower_lows"] = np.where(lo < _lag(lo, 1), 1, 0).astype(np.int32)
    pc1 = out["price_change_1"].to_numpy()
    vc = out["volume_change"].to_numpy()
    out["pv_divergence"] = np.where((pc1 > 0) & (vc < 0), 1, 0).astype(np.int32)
    out["_ema_off"] = ema_off
    out["_avg_gain"] = ag
    out["_avg_loss"] = al
    return out
