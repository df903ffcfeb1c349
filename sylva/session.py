"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "sylva", shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for the jobs in this package.

    AQE is on so that small model and node tables are broadcast by their
    measured size and skewed shuffle partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    directory. Only a local-mode session without one gets a fresh folder of
    its own; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="sylva-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def written_once(df: DataFrame, label: str, records_per_file: int = 0) -> Iterator[DataFrame]:
    """``df`` as a Parquet table in the shared checkpoint folder, removed at the end of the block.

    The table survives the loss of executors. With ``records_per_file``, files are
    cut after that many rows, so a small table is still read by several tasks.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", records_per_file).parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_version(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A folder for one run's copy of the table ``name``; the last one by name is the current one.

    Earlier copies stay readable, also for results that still refer to them.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return os.path.join(output_root(spark, output_dir), name, f"{stamp}-{uuid.uuid4().hex[:8]}")


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder under which jobs write their tables.

    An explicit ``output_dir`` wins; otherwise ``sylva.output.dir`` from the
    session, otherwise a ``sylva`` folder inside the session's warehouse.
    """
    if output_dir:
        return output_dir
    configured = spark.conf.get("sylva.output.dir", None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "sylva")
