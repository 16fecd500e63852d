"""Spark session setup and the shared directory for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# None of the settings in this module affect results.

# Routing runs the same few query plans many times, so cache their generated code and avoid the overhead
# of full plan descriptions and of capturing the Python call site of every expression.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A matrix compresses to about three bytes per row, so Spark's defaults would give each task far too many rows.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession tuned for this library. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("rideshed").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_task_sizes(spark)
    return spark


def configure_task_sizes(spark: SparkSession) -> None:
    """Apply partition sizing defaults for study tables without overriding existing session settings."""
    cores = spark.sparkContext.defaultParallelism
    # AQE coalesces small partitions but never splits aggregation partitions, so start high on a cluster.
    shuffle_partitions = cores if _is_local(spark) else max(2000, 8 * cores)
    for name, value in {
        **TASK_SIZE_SETTINGS,
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    current_checkpoint_dir = context.getCheckpointDir() or ""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    ).rstrip("/")
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="rideshed-")
    if (
        not current_checkpoint_dir
        or urlparse(folder).path not in current_checkpoint_dir
    ):
        context.setCheckpointDir(folder)
    return folder


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
