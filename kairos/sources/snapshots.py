"""Sets of tables that become current together.

Every snapshot has a folder of its own under ``data``, and a small manifest under ``manifests`` that names its tables. The manifest
is put in place last, by a rename. So readers see all tables of a snapshot or none, a stop midway
leaves the snapshot before it current, and publishing never touches an earlier one. As no snapshot uses another's files,
an old one can be removed: first its manifest, then its folder.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

NAME = "%Y%m%dT%H%M%SZ"
_PUBLISHED: set[str] = set()


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _manifest(root: str, at: dt.datetime) -> str:
    return f"{root}/manifests/{at.astimezone(dt.timezone.utc).strftime(NAME)}.json"


def snapshots(spark: SparkSession, root: str) -> list[dt.datetime]:
    """Moments of all complete snapshots, oldest first."""
    folder, fs = _fs(spark, f"{root}/manifests")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(dt.datetime.strptime(n, f"{NAME}.json").replace(tzinfo=dt.timezone.utc) for n in names if n.endswith(".json"))


def publish(spark: SparkSession, root: str, at: dt.datetime, tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> None:
    """Write tables, each with its partition columns, and make them the snapshot of ``at``."""
    data = f"{root}/data/{at.astimezone(dt.timezone.utc).strftime(NAME)}-{uuid.uuid4().hex[:8]}"
    for name, (df, partition_by) in tables.items():
        df.write.partitionBy(*partition_by).parquet(f"{data}/{name}")
    content = json.dumps({name: f"{data}/{name}" for name in tables})
    waiting, fs = _fs(spark, f"{data}/manifest")
    stream = fs.create(waiting)
    stream.write(content.encode())
    stream.close()
    target, _ = _fs(spark, _manifest(root, at))
    fs.mkdirs(target.getParent())
    if not fs.rename(waiting, target):
        raise FileExistsError(f"a snapshot of {at} is already published")
    _PUBLISHED.add(data)


def snapshot_tables(spark: SparkSession, root: str, at: dt.datetime | None = None) -> dict[str, str]:
    """Paths of a snapshot's tables, by name: that of ``at``, or the newest."""
    at = at or max(snapshots(spark, root))
    return json.loads("".join(row[0] for row in spark.read.text(_manifest(root, at)).collect()))


def remove_snapshot(spark: SparkSession, root: str, at: dt.datetime) -> None:
    """Remove a snapshot that this process published; those of others are for their owners to delete."""
    data = next(iter(snapshot_tables(spark, root, at).values())).rpartition("/")[0]
    if data not in _PUBLISHED:
        raise PermissionError(f"the snapshot of {at} was published by another process")
    for path in (_manifest(root, at), data):
        target, fs = _fs(spark, path)
        fs.delete(target, True)
    _PUBLISHED.remove(data)
