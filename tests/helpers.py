import datetime as dt

UTC = dt.timezone.utc


def t(day: int, hour: int = 0, minute: int = 0, month: int = 1, year: int = 2024):
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def bars_frame(spark, rows, symbol="S"):
    """rows: (high, low, close, volume); one bar per 4 hours from 2024-01-01."""
    data = []
    for i, (h, lo, c, v) in enumerate(rows):
        data.append((symbol, t(1) + dt.timedelta(hours=4 * i), i, float(c), float(h), float(lo), float(c), float(v)))
    return spark.createDataFrame(
        data, "symbol string, ts timestamp, bar_idx long, open double, high double, low double, "
              "close double, volume double")
