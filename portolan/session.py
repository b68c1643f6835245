"""Session settings and shared working folders.

Jobs that materialise intermediate results (checkpoints, stored tables,
stream checkpoints) write under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name a shared file system; we read it from the
session and never invent a machine-local path there.  Only a ``local[...]``
master without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings tuned for large inputs: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at runtime from observed sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (seen record ids) grows with the data; RocksDB keeps it
    # on local disk with incremental checkpoints instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options this package is tuned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when the session names one.  Without it a
    local-mode session gets a fresh temporary folder; any other master is an
    error, because executors would not share a machine-local path.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running portolan jobs"
        )
    folder = tempfile.mkdtemp(prefix="portolan-")
    sc.setCheckpointDir(folder)
    return folder


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """For steps that store their result: Spark removes their shuffle files as soon as they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_reads(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """For steps that sort wide rows where they read them and store their result: a task reads about ``size`` of files, so it holds few rows in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def few_writers(spark: SparkSession, size: str = "1m") -> Iterator[None]:
    """For steps that write many small files: small tables go to as many tasks as there are cores, larger ones to tasks that read about ``size`` each."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/portolan/{name}-{uuid.uuid4().hex[:12]}"
