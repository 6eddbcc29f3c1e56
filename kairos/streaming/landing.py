"""Landing raw candle pages continuously into the settled candle table.

Each micro-batch of pages is parsed once, by many tasks; entries with a missing
value and unparseable pages are written aside under the batch id; the rest are
merged into the candle table per (symbol, timeframe, ts), the highest
``batch_no`` winning, so an earlier or repeated page changes nothing. The table has
one folder for each month: folders for each series would multiply with the
instruments. The stream checkpoints its progress; a restart replays at most the
unfinished batch, whose writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.sources import pages as pg
from kairos.sources.merge import merge_into, read_or_empty
from kairos.sources.store import CANDLE_SCHEMA

PAGE_SCHEMA = T.StructType([
    T.StructField("batch_no", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()), T.StructField("since_ms", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("payload", T.StringType())])
STORED = T.StructType(CANDLE_SCHEMA.fields + [T.StructField("month", T.StringType())])


def _paths(root: str) -> dict[str, str]:
    return {n: f"{root}/{n}" for n in ("candles", "rejects", "checkpoint")}


def _process(pages: DataFrame, batch_id: int, root: str) -> None:
    spark = pages.sparkSession
    p = _paths(root)
    # Pages are few and long: dealt out by number, they are parsed by all tasks however few files they came in.
    entries = (pg.judged_entries(pages.repartition("batch_no"))
               .select("symbol", "timeframe", "epoch_ms", *pg.VALUE_NAMES, "batch_no", "entry_no", "reason").persist())
    (entries.filter("reason IS NOT NULL").select("batch_no", "symbol", "entry_no", "reason", F.lit(batch_id).alias("stream_batch"))
     .write.mode("overwrite").parquet(f"{p['rejects']}/stream_batch={batch_id}"))
    landed = (entries.filter("reason IS NULL").withColumn("ts", F.timestamp_millis("epoch_ms"))
              .withColumn("month", F.date_format("ts", "yyyy-MM")))
    merge_into(spark, p["candles"], landed, ["symbol", "timeframe", "ts"], ["month"], STORED, version="batch_no")
    entries.unpersist()


def run_landing_stream(spark: SparkSession, page_dir: str, root: str, files_per_batch: int = 1):
    src = (spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
           .parquet(page_dir))
    query = (src.writeStream.foreachBatch(lambda df, bid: _process(df, bid, root))
             .option("checkpointLocation", _paths(root)["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def landed_candles(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, _paths(root)["candles"], STORED).drop("month")
