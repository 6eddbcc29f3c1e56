"""Reading corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.session import work_path
from kairos.sources.tables import table_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()


#: Rows that go to a Python worker at once. Texts are long: the default of 10,000 takes hundreds of MB on both sides.
BATCH_ROWS = 1000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(table_path(data_dir, name))


#: Removes a query's shuffle files as soon as it ends, and not only when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and plans that use the table several times compute it once.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    path = work_path(spark, "llm", name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    _WRITTEN.add(path)
    return spark.read.schema(df.schema).parquet(path)


_WRITTEN: set[str] = set()


def discard(table: DataFrame) -> None:
    """Remove a table of :func:`materialize` that nothing reads any more; other tables are left alone."""
    jvm = table.sparkSession._jvm
    for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
        for path in [path for path in _WRITTEN if folder.endswith(path.partition(":")[2] or path)]:
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(hadoop_path, True)
            _WRITTEN.remove(path)
