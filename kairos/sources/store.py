"""Storing and loading the job's tables (Parquet and CSV), with declared schemas.

Writes replace what was there: whole tables, or with ``partitionOverwriteMode
= dynamic`` only the partitions present in the new data. Reads always
declare the schema, so timestamps stay UTC instants, flags stay integers
and doubles keep every bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.params import INDICATORS, INT_COLUMNS, LABELS

def _gold_schema() -> T.StructType:
    fields = [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
              T.StructField("bar_idx", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")]
    for c in INDICATORS + LABELS:
        fields.append(T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.DoubleType()))
    return T.StructType(fields)


GOLD_SCHEMA = _gold_schema()
SCALER_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType())])
LIBRARY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("bar_idx", T.LongType()), T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("regime", T.StringType())])
OUTCOME_SCHEMA = GOLD_SCHEMA
CANDLE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")],
    T.StructField("batch_no", T.LongType())])


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  dynamic: bool = False) -> None:
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_COLUMNS = ("timestamp", "open", "high", "low", "close", "volume")


def write_candle_csv(candles: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Candles as CSV with header ``timestamp,open,high,low,close,volume``.

    ``candles`` carries ``ts`` and the five values plus any partition
    columns. Only the partitions present are replaced.
    """
    spark = candles.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out = candles.select(*partition_by, F.col("ts").alias("timestamp"),
                         "open", "high", "low", "close", "volume")
    writer = (out.write.mode("overwrite").option("header", True)
              .option("timestampFormat", CSV_TIME_FORMAT).option("nullValue", ""))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


#: Quoted strings keep commas, line breaks and outer spaces; a quote is doubled, and a backslash means itself.
EXACT_CSV = {"header": True, "quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ROWS_PER_CSV_FILE = 500_000


def write_exact_csv(df: DataFrame, path: str) -> None:
    """A table as CSV files with a header each, replacing what was there; :func:`read_exact_csv` returns the same rows.

    A reader can't split a file whose strings may hold line breaks, so files are kept to ``ROWS_PER_CSV_FILE`` rows.
    """
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (df.write.mode("overwrite").options(**EXACT_CSV)
     .option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path))


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The reader takes empty fields for its null value, and only then are quoted ones empty strings.
    return (spark.read.schema(schema).options(**EXACT_CSV).option("nullValue", "\0null").option("multiLine", True)
            .option("mode", "FAILFAST").csv(path))


def read_candle_csv(spark: SparkSession, path: str,
                    partition_fields: tuple[T.StructField, ...] = ()) -> DataFrame:
    """Well-formed candle lines with ``_malformed`` holding the text of bad lines."""
    fields = [T.StructField("timestamp", T.TimestampType())]
    fields += [T.StructField(c, T.DoubleType()) for c in CSV_COLUMNS[1:]]
    fields += [T.StructField("_malformed", T.StringType())]
    fields += list(partition_fields)
    return (spark.read.schema(T.StructType(fields)).option("header", True)
            .option("timestampFormat", CSV_TIME_FORMAT).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_malformed").csv(path))


def scan_candle_csv(spark: SparkSession, path: str, symbol: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Read one symbol's CSV files into a table at ``out``: the well-formed candles, and a report with one row.

    The report counts lines and malformed lines. The table is stored because the reader checks only
    columns that a query reads, so a mere count over the files would let bad lines pass.
    """
    lines = read_candle_csv(spark, path).select(F.lit(symbol).alias("symbol"), F.col("timestamp").alias("ts"), *CSV_COLUMNS[1:], "_malformed")
    write_parquet(lines, out)
    stored = read_parquet(spark, out, lines.schema)
    report = stored.groupBy().agg(F.count(F.lit(1)).alias("n_lines"), F.count("_malformed").alias("n_malformed"))
    return stored.filter("_malformed IS NULL").drop("_malformed"), report.select(F.lit(symbol).alias("symbol"), "*")
