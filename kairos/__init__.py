"""kairos: historical analog search on market candles, built on Spark.

Candles are settled, resampled into bars, described by trend, momentum,
volatility and volume indicators, labelled with what followed, and searched
for the past bars most like a given one within the same trend regime. The
outcomes of those analogs become a win rate, an expectancy and a signal.
"""

__all__ = ["session", "params"]
