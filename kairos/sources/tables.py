"""Reading the landed market tables.

Every table is read with its declared columns; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CANDLE_COLUMNS = ("symbol", "timeframe", "ts", "open", "high", "low", "close",
                  "volume", "batch_no", "fetched_at")

SCHEMAS = {
    "ohlcv_candles": ("symbol string, timeframe string, ts timestamp, open double, "
                      "high double, low double, close double, volume double, "
                      "batch_no bigint, fetched_at timestamp"),
    "candle_pages": ("batch_no bigint, symbol string, timeframe string, since_ms bigint, "
                     "fetched_at timestamp, payload string"),
    "instruments": ("symbol string, base string, quote string, settle string, kind string, "
                    "tick_size double, listed_at timestamp, delisted_at timestamp"),
    "analog_requests": ("request_id bigint, symbol string, as_of timestamp, k int, "
                        "requested_at timestamp"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table and cast it to its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    for part in schema.split(","):
        col_name, col_type = part.strip().split(" ", 1)
        cols.append(F.col(col_name).cast(col_type).alias(col_name))
    return df.select(*cols)


def read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ohlcv_candles")
