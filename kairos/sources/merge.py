"""Keyed merges into stored Parquet tables.

A merge rewrites only the partitions the new rows touch: it reads those
partitions (listing and reading only their folders), combines them with the
new rows, keeps one row per key by a grouped ``max_by``, and writes the result to a
folder of its own beside the table (``<table>.merges``). Only then it replaces the
partitions with a dynamic overwrite and marks the merge as applied. Rows are shuffled
once, by partition, so that both writes have few files for each.

An overwrite that is stopped midway can leave partitions missing. The next merge
therefore first applies the last result if it is complete but has no mark, so no stored row
depends on an overwrite running to its end. A result is removed once the next one is applied,
so what a merge returns can be read until then. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.operators.settle import settle_candles


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def merge_into(spark: SparkSession, path: str, new: DataFrame, key: list[str],
               partition_by: list[str], schema: T.StructType,
               version: str | None = None) -> DataFrame:
    """Upsert ``new`` into the table at ``path``; returns the rows written.

    All rows of a key lie in one partition, or ``key`` names the partition's columns too.
    With ``version``, the row with the highest version wins per key (equal
    versions are copies). Without it, new rows replace stored rows by key.
    """
    number = _finish_last_merge(spark, path, partition_by, schema) + 1
    new = new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if table_exists(spark, path):
        old = touched_partitions(path, spark, schema, new, partition_by)
    else:
        old = spark.createDataFrame([], schema)
    if version is not None:
        names = [f.name for f in schema.fields]
        both = (old.withColumn("_src", F.lit(0)).unionByName(new.withColumn("_src", F.lit(1)))
                .withColumn("_share", F.pmod(F.hash(*key), F.lit(SHARES))).repartition(*partition_by, "_share"))
        best = F.max_by(F.struct(*names), F.struct(F.col(version), F.col("_src")))
        merged = both.groupBy(*partition_by, "_share", *[c for c in key if c not in partition_by]).agg(best.alias("_row")).select("_row.*")
    else:
        merged = _gathered(old.join(new.select(*key).distinct(), key, "left_anti").unionByName(new), partition_by)
    return _store(spark, path, merged, number, partition_by, schema)


def finish_merge(spark: SparkSession, path: str, partition_by: list[str], schema: T.StructType) -> None:
    """Complete a merge or replacement that was stopped midway, so that the table can be read."""
    _finish_last_merge(spark, path, partition_by, schema)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_by: list[str],
                       schema: T.StructType) -> DataFrame:
    """Replace the partitions of ``rows`` with them, as safely as a merge; returns the rows written."""
    number = _finish_last_merge(spark, path, partition_by, schema) + 1
    return _store(spark, path, _gathered(rows, partition_by), number, partition_by, schema)


#: Tasks, and so files, over which a merge spreads each partition at most.
SHARES = 16


def _gathered(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of each partition in few tasks; large ones are split by size."""
    return rows.hint("rebalance", *partition_by)


#: Results written by this process. Each is removed once the next one of its table is applied.
_RESULTS: dict[str, str] = {}


def _store(spark: SparkSession, path: str, rows: DataFrame, number: int, partition_by: list[str],
           schema: T.StructType) -> DataFrame:
    result = f"{_merges_path(path)}/{number:012d}"
    rows.write.parquet(result)
    _apply(spark, path, result, partition_by, schema)
    if path in _RESULTS:
        before = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_RESULTS[path])
        before.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
    _RESULTS[path] = result
    return spark.read.schema(schema).parquet(result)


APPLIED = "_APPLIED"


def _merges_path(path: str) -> str:
    return f"{path.rstrip('/')}.merges"


def _replace_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite the partitions of ``rows``, which are stored by partition already."""
    rows.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def _apply(spark: SparkSession, path: str, result: str, partition_by: list[str], schema: T.StructType) -> None:
    _replace_partitions(spark.read.schema(schema).parquet(result), path, partition_by)
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{result}/{APPLIED}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def _finish_last_merge(spark: SparkSession, path: str, partition_by: list[str], schema: T.StructType) -> int:
    """Apply the last merge's result if it was stopped before its mark; returns that merge's number, or 0."""
    if not table_exists(spark, _merges_path(path)):
        return 0
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_merges_path(path))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last = max((int(status.getPath().getName()) for status in fs.listStatus(folder)), default=0)
    result = f"{_merges_path(path)}/{last:012d}"
    if table_exists(spark, f"{result}/_SUCCESS") and not table_exists(spark, f"{result}/{APPLIED}"):
        _apply(spark, path, result, partition_by, schema)
    return last


# Characters that Hive-style partition folder names escape as %XX.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def _folder_value(value) -> str:
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    text = str(value)
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in text)


def touched_partitions(stored_path: str, spark: SparkSession, schema: T.StructType,
                        new: DataFrame, partition_by: list[str]) -> DataFrame:
    """Stored rows of the partitions that ``new`` writes to.

    Only their folders are listed and read, so the cost of a merge follows the
    partitions its batch spans and not those stored.
    """
    values = new.select(*partition_by).distinct().collect()
    root = stored_path.rstrip("/")
    folders = ["/".join([root] + [f"{c}={_folder_value(row[c])}" for c in partition_by]) for row in values]
    present = [f for f in folders if table_exists(spark, f)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*present)


# The candle table, partitioned by the UTC date of the candle and by whether it was
# fetched on a later date. Candles that arrive late, for many dates back, are few: kept
# apart, they are merged without rewriting all candles of those dates. Either part has one
# row per key, and readers get the newer of the two.
CANDLE_TABLE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")],
    T.StructField("batch_no", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ts_day", T.DateType()), T.StructField("late", T.IntegerType())])
CANDLE_PARTITIONS = ["ts_day", "late"]
CANDLE_KEY = ["symbol", "ts"]


def merge_candles(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge one group of fetched candles: new keys are inserted, a stored
    candle is replaced only by a higher ``batch_no``."""
    rows = batch.withColumn("ts_day", F.to_date("ts")).withColumn("late", (F.to_date("fetched_at") > F.col("ts_day")).cast("int"))
    return merge_into(spark, path, rows, CANDLE_KEY + CANDLE_PARTITIONS, CANDLE_PARTITIONS, CANDLE_TABLE_SCHEMA, version="batch_no")


def upsert_candle_days(spark: SparkSession, path: str, initial: DataFrame,
                       groups: list[DataFrame]) -> None:
    """Store ``initial`` settled, then merge each group in order, one merge each."""
    merge_candles(spark, path, initial)
    for group in groups:
        merge_candles(spark, path, group)


def stored_candles(spark: SparkSession, path: str) -> DataFrame:
    """The settled table: one row per symbol and candle time."""
    rows = read_or_empty(spark, path, CANDLE_TABLE_SCHEMA).drop("late")
    return settle_candles(rows.repartition("ts_day", *CANDLE_KEY), key=("ts_day", *CANDLE_KEY)).drop("ts_day")
