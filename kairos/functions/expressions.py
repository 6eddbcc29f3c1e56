"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from kairos.params import TIMEFRAME_MS


def series_window(part: str | list[str] = "symbol", order: str = "bar_idx"):
    """Rows of one series in bar order; lookbacks count bars, not hours."""
    parts = [part] if isinstance(part, str) else list(part)
    return Window.partitionBy(*parts).orderBy(order)


def ratio_change(x: Column, prior: Column) -> Column:
    """x / prior - 1, NULL when prior is NULL or zero (never infinite)."""
    return F.try_divide(x, prior) - F.lit(1.0)


def pct_change(col: str, lag: int, w) -> Column:
    return ratio_change(F.col(col), F.lag(col, lag).over(w))


def full_frame(agg: Column, w, start: int, end: int, index: str = "bar_idx") -> Column:
    """``agg`` over rows start..end of the frame, NULL unless all those rows exist."""
    frame = w.rowsBetween(start, end)
    size = end - start + 1
    return F.when(F.count(F.col(index)).over(frame) == size, agg.over(frame))


def squared_l2(a: Column, b: Column) -> Column:
    """Sum of squared differences of two equal-length double arrays, no root."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def timeframe_ms(col: str = "timeframe") -> Column:
    """Milliseconds of a timeframe name; NULL for an unknown name."""
    expr = None
    for name, ms in TIMEFRAME_MS.items():
        cond = F.col(col) == F.lit(name)
        expr = F.when(cond, F.lit(ms)) if expr is None else expr.when(cond, F.lit(ms))
    return expr.cast("long")


def symbol_slug(col: str = "symbol") -> Column:
    """File-safe symbol: every '/' and ':' becomes '_'; length is unchanged."""
    return F.translate(F.col(col), "/:", "__")


def bucket_start(ts: Column, width_ms: int | Column) -> Column:
    """Start of the width-long bucket holding ts, aligned to the epoch (UTC midnight)."""
    width = width_ms if isinstance(width_ms, Column) else F.lit(width_ms)
    width_us = width.cast("long") * F.lit(1000).cast("long")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width_us))


def regime_of(trend: Column) -> Column:
    return F.when(trend == 1, F.lit("LONG")).otherwise(F.lit("SHORT"))
