"""Topic records: reading and writing the raw, verified and alert topics.

A topic is either Kafka (``{"kafka.bootstrap.servers": ..., "subscribe": ...}``
options) or a folder of Parquet files with the record columns
(topic, kafka_partition, kafka_offset, kafka_ts, key, value) - the form topics
take when they are exported, replayed or tested offline. Both give the same
DataFrame shape, batch or streaming.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxguard import schemas as S


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: Kafka options, or a Parquet path of exported records.

    Kafka options pass straight to the source, e.g. ``minPartitions`` to split a
    topic with few partitions over more tasks, or ``maxOffsetsPerTrigger`` to
    bound a micro-batch.
    """

    path: str | None = None
    kafka: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The whole topic as a batch DataFrame."""
    if topic.is_kafka:
        opts = {"startingOffsets": "earliest", **topic.kafka}
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(S.TOPIC_RECORD).parquet(topic.path)


def read_topic_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a stream from the latest committed position (Kafka) or as new files appear."""
    if topic.is_kafka:
        return _from_kafka(spark.readStream.format("kafka").options(**topic.kafka).load())
    reader = spark.readStream.schema(S.TOPIC_RECORD)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_trigger)
    base, pattern = stream_location(topic.path)
    if base:
        reader = reader.option("basePath", base)
    return reader.parquet(pattern)


def stream_location(path: str) -> tuple[str | None, str]:
    """A file stream source watches a folder; a single exported Parquet file is
    watched through a one-file pattern in its parent folder."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        parent, name = os.path.split(local.rstrip("/"))
        return parent, f"{parent}/{name[:-1]}[{name[-1]}]"
    return None, path


def write_topic_batch(records: DataFrame, topic: Topic, mode: str = "append") -> None:
    """Write (key, value) records, plus any extra columns kept for tracing, to a topic."""
    if topic.is_kafka:
        records.select("key", "value").write.format("kafka").options(**topic.kafka).save()
    else:
        records.write.mode(mode).parquet(topic.path)


def kafka_records(df: DataFrame, topic: Column) -> DataFrame:
    """(topic, key, value) rows for the Kafka sink, which routes each row to the
    topic named in its ``topic`` column: one query can feed several topics
    (the verified and the dead-letter topic) from one verdict per record."""
    return df.select(topic.alias("topic"), F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))
