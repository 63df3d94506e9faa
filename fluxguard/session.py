"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC everywhere, adaptive execution with skew
# splitting (one gateway device can carry a large share of all readings),
# and 64-bit microsecond Parquet timestamps so time filters can skip row groups.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Outputs split by route or hour are written by concurrent writers instead of
    # sorting every task's rows by the partition value first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Batches for Python workers are bounded by bytes, so long texts do not fill a worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # A field given twice inside a nested JSON object does not spoil the whole record.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.redaction.string.regex": "(?i)secret|_[io]pad|master.?key|password",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators assume (runtime-settable ones only)."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a setting fixed at start-up keeps the cluster's value
            pass
    return spark


def build_session(master: str = "local[*]", app: str = "fluxguard", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). Only when neither is set, as in local runs, a fresh folder on
    Hadoop's default file system is registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    # A plain path lies on Hadoop's default file system, which a cluster's machines share.
    fallback = f"{sc._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/fluxguard-{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(fallback)
    return (sc.getCheckpointDir() or fallback).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


MIB = 1024 * 1024


def recommended_settings(input_bytes: int, task_slots: int, shuffle_target_bytes: int = 256 * MIB,
                         split_bytes: int = 128 * MIB) -> dict[str, str]:
    """Partition sizing for one run over ``input_bytes`` of input on ``task_slots`` slots.

    Shuffles start with about one partition per ``shuffle_target_bytes`` of input
    (never fewer than two waves of tasks) and adaptive execution coalesces small
    ones toward the advisory size; scans split files at ``split_bytes``, which keeps
    a task's decoded JSON well inside executor memory. The numbers are a starting
    point for a job's configuration, not a limit on any result.
    """
    shuffle_partitions = max(2 * task_slots, -(-input_bytes // shuffle_target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_target_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (a metadata listing, no data read)."""
    sc = spark.sparkContext
    total = 0
    for p in paths:
        path = sc._jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        total += fs.getContentSummary(path).getLength()
    return total


def size_for_input(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Apply :func:`recommended_settings` for the given inputs to the session."""
    settings = recommended_settings(input_bytes(spark, paths), spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
