"""Files of the time-series table and the reading archive.

The series table is laid out in one-hour chunks (``chunk=`` folders), rows
ordered by device then time inside each chunk, timestamps as 64-bit
microseconds, so a (device, time range) read prunes folders and skips row
groups by their statistics.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxguard import schemas as S
from fluxguard.operators.series import hour_chunk

CHUNKED_SERIES = T.StructType(S.READING.fields + [T.StructField("chunk", T.TimestampType())])


def write_series_chunks(series: DataFrame, path: str, mode: str = "append", partitions: int | None = None) -> None:
    """Write readings into hour chunks.

    Rows are range-partitioned on (chunk, device_id, src_timestamp): every task
    writes a contiguous, sorted slice, so a busy hour is split over several
    tasks and files while quiet hours share one task (few small files), and
    each file is ordered by device then time, which keeps row-group statistics
    tight for (device, time range) reads.
    """
    spark = series.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = series.select(*S.READING_FIELDS).withColumn("chunk", hour_chunk(F.col("src_timestamp")))
    laid_out = chunked.repartitionByRange(n, "chunk", "device_id", "src_timestamp").sortWithinPartitions(
        "chunk", "device_id", "src_timestamp")
    laid_out.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("chunk").parquet(path)


def read_series_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunked table with its declared schema (chunk is the partition column)."""
    return spark.read.schema(CHUNKED_SERIES).parquet(path)


def read_series_range(spark: SparkSession, path: str, devices: list[str], start: str, end: str) -> DataFrame:
    """Readings of ``devices`` with ``start <= src_timestamp < end`` (UTC texts).

    The chunk filter prunes partitions; the device and time filters are pushed
    into the Parquet scan.
    """
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    table = read_series_chunks(spark, path)
    return table.where(
        (F.col("chunk") >= F.date_trunc("hour", lo)) & (F.col("chunk") < hi)
        & F.col("device_id").isin(*devices)
        & (F.col("src_timestamp") >= lo) & (F.col("src_timestamp") < hi)
    ).select(*S.READING_FIELDS)


def run_id_for(records: DataFrame) -> str:
    """A name for one run over a set of topic records, derived from the offset range
    it covers in each topic partition: a rerun over the same records gets the same
    name, so its output replaces the earlier attempt instead of adding to it. Only
    one summary row per topic partition reaches the driver."""
    ranges = records.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"), F.count(F.lit(1)).alias("n")
    ).orderBy("topic", "kafka_partition").collect()
    text = ";".join(f"{r.topic}:{r.kafka_partition}:{r.lo}-{r.hi}:{r.n}" for r in ranges)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def write_archive(readings: DataFrame, folder: str, run_id: str) -> str:
    """Append one run of readings to the Parquet archive.

    Each run writes its own ``run=`` folder with overwrite, so a retried run
    replaces its own partial output instead of duplicating it; Spark's commit
    protocol keeps uncommitted task files out of the folder.
    """
    spark = readings.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    target = f"{folder.rstrip('/')}/run={run_id}"
    readings.select(*S.READING_FIELDS).write.mode("overwrite").parquet(target)
    return target


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived readings, read with the declared four-column schema."""
    return spark.read.schema(S.READING).option("recursiveFileLookup", "true").parquet(folder)
