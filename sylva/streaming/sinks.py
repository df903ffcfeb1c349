"""Stream sources and idempotent, restartable sinks for ``foreachBatch``.

A micro-batch writes its rows under ``batch_id=<n>`` with overwrite, so a
batch replayed after a restart replaces its own earlier attempt instead of
adding to it. State that must see all earlier batches (requests already
scored, rows already counted) is read from the partitions of lower batch
ids. Running totals are written as versioned snapshots ``version=<n>``;
batch n folds its counts into the latest snapshot below n, so replaying it
gives the same snapshot.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def state_folder(spark: SparkSession, root: str, job: str, source: str) -> str:
    """Folder for the state of one job over one source.

    A source folder keeps its state while files are added to it. A single file
    that is replaced (another length or modification time) is a new source.
    """
    fs, p = _fs(spark, source)
    status = fs.getFileStatus(p)
    identity = [status.getPath().toString()]
    if not status.isDirectory():
        identity += [str(status.getLen()), str(status.getModificationTime())]
    return os.path.join(root, job, hashlib.sha1("|".join(identity).encode()).hexdigest()[:12])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` (a folder), or of the single file ``path``, read with ``schema``."""
    fs, p = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent = os.path.dirname(path.rstrip("/"))
    return reader.option("basePath", parent).parquet(path + "*")


def numbered(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers n of committed ``<prefix>=<n>`` folders (those with a ``_SUCCESS`` marker) under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def earlier_batches(spark: SparkSession, root: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when there are none."""
    done = [n for n in numbered(spark, root, "batch_id") if n < batch_id]
    if not done:
        return None
    paths = [os.path.join(root, f"batch_id={n}") for n in done]
    return spark.read.parquet(*paths).select(*columns)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) the rows of one micro-batch."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batch partitions under ``root`` (an empty table when there are none)."""
    done = numbered(spark, root, "batch_id")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[os.path.join(root, f"batch_id={n}") for n in done]).select(*schema.fieldNames())


def fold_counts(spark: SparkSession, root: str, batch_id: int, delta: DataFrame, keys: list[str], sums: list[str]) -> None:
    """Write snapshot ``batch_id`` = latest snapshot below it plus ``delta``, summed by ``keys``."""
    prior = [n for n in numbered(spark, root, "version") if n < batch_id]
    merged = delta.select(*keys, *sums)
    if prior:
        merged = spark.read.parquet(os.path.join(root, f"version={prior[-1]}")).select(*keys, *sums).unionByName(merged)
    totals = merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    totals.write.mode("overwrite").parquet(os.path.join(root, f"version={batch_id}"))


def latest_counts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The latest committed snapshot (an empty table when there is none)."""
    done = numbered(spark, root, "version")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(root, f"version={done[-1]}")).select(*schema.fieldNames())
