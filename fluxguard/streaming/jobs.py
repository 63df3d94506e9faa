"""Streaming jobs: the verifier, thresholder, saver, series writer and notifier.

Every job keeps its progress in a checkpoint folder and never drops late data
(there is no watermark). Outputs are replay-safe:

* file sinks with Spark's commit log (the archive, de-duplicated readings),
  whose readers only see committed files;
* ``foreachBatch`` sinks that write each micro-batch into its own
  ``batch=<id>`` folder. The folder appears when it is complete, and a retried
  batch leaves it as it is, so another stream can read it as its input.

A job that judges records (verification) writes both of its outputs from one
verdict per record: a single partitioned write per batch. A micro-batch that
arrives in fewer splits than there are task slots (a topic with few
partitions) is spread over all slots before the per-record work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from fluxguard import schemas as S
from fluxguard.operators import history as H
from fluxguard.operators import records as R
from fluxguard.operators import series as SE
from fluxguard.operators.notifications import render_notifications
from fluxguard.plans import jobs as J
from fluxguard.sources.folders import exists, write_once
from fluxguard.sources.series_store import CHUNKED_SERIES, write_series_chunks
from fluxguard.sources.tables import spread_rows
from fluxguard.sources.topics import kafka_records
from fluxguard.streaming.dimensions import LiveDimension

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Trigger = dict  # e.g. {"availableNow": True} or {"processingTime": "10 seconds"}


def batch_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def batch_folder(base: str, batch_id: int) -> str:
    """The folder a micro-batch writes to; a retried batch writes the same one."""
    return f"{base.rstrip('/')}/{batch_name(batch_id)}"


def save_batch(rows: DataFrame, base: str, batch_id: int, by: str | None = None) -> None:
    """Write a micro-batch's output once, partitioned by the column ``by`` if there is one."""

    def write(path: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(by) if by else writer).parquet(path)

    write_once(rows.sparkSession, base, batch_name(batch_id), write)


def _start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger,
           name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def use_disk_state(spark: SparkSession) -> None:
    # Unbounded keyed state (windows that accept any late alert, every key ever
    # seen) lives in RocksDB on local disk and in the checkpoint, not on the heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# ---------------------------------------------------------------- verifier

def start_verification(records: DataFrame, keys: LiveDimension, out: str | None, checkpoint: str,
                       trigger: Trigger | None = None, name: str | None = None,
                       kafka: dict | None = None, topics: tuple[str, str] = ("sensors-verified", "sensors-dead")
                       ) -> StreamingQuery:
    """Raw topic stream -> ``out/batch=N/route={verified,dead_letter}``, or to Kafka.

    ``keys`` holds :func:`fluxguard.operators.verification.signing_keys` of the
    registry; it is loaded before the first batch and refreshed by age. With
    ``kafka`` producer options, each batch is written once to Kafka, every row to
    the verified or the dead-letter topic of ``topics`` by its verdict (dead
    letters carry their status and raw text).
    """

    def judge(batch: DataFrame, batch_id: int) -> None:
        checked = J.routed(J.check_records(spread_rows(batch), keys.snapshot()))
        if kafka:
            verified_topic, dead_topic = topics
            is_verified = F.col("route") == J.VERIFIED_ROUTE
            value = F.when(is_verified, F.col("value")).otherwise(
                F.to_json(F.struct(*[F.col(c) for c in J.CHECKED_COLUMNS[2:]])))
            keyless = checked.select("route", F.lit(None).alias("key"), value.alias("value"))
            kafka_records(keyless, F.when(is_verified, F.lit(verified_topic)).otherwise(F.lit(dead_topic))).write.format("kafka").options(**kafka).save()
            return
        save_batch(checked, out, batch_id, by="route")

    return _start(records, judge, checkpoint, trigger or {"availableNow": True}, name)


def read_verification_output(spark: SparkSession, out: str, route: str | None = None) -> DataFrame:
    """All batches of a streaming verification output, optionally one route."""
    df = spark.read.parquet(out)
    return df.where(F.col("route") == route) if route else df


# ---------------------------------------------------------------- thresholder

def start_alerting(readings_records: DataFrame, devices: LiveDimension, params: LiveDimension, out: str,
                   checkpoint: str, trigger: Trigger | None = None, name: str | None = None,
                   decoded: bool = False) -> StreamingQuery:
    """Input topic stream -> alerts in ``out/batch=N`` (alert columns plus the JSON value).

    Devices and parameters are loaded before the first batch; each batch uses
    the snapshots current at its start.
    """

    def alert(batch: DataFrame, batch_id: int) -> None:
        readings = spread_rows(batch) if decoded else R.decode_readings(spread_rows(batch))
        alerts = J.alerts_from_readings(readings, devices.snapshot(), params.snapshot())
        save_batch(alerts.select(*J.ALERT_COLUMNS, R.alert_json().alias("value")), out, batch_id)

    return _start(readings_records, alert, checkpoint, trigger or {"availableNow": True}, name)


# ---------------------------------------------------------------- saver

def start_archive(records: DataFrame, archive: str, checkpoint: str, trigger: Trigger | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Every decoded reading appended to a Parquet archive through the file sink.

    The sink's commit log makes each batch visible exactly once: files of a
    batch cut off by a failure are never listed by readers.
    """
    records.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    readings = R.decode_readings(records).select(*S.READING_FIELDS)
    writer = readings.writeStream.format("parquet").option("path", archive).option(
        "checkpointLocation", checkpoint).outputMode("append").trigger(**(trigger or {"processingTime": "10 seconds"}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------- series writer

def read_appended(spark: SparkSession, appended: str) -> DataFrame | None:
    """What a series stream has appended, with the ``batch`` and the hour ``chunk`` of each row; None before its first batch."""
    if not exists(spark, appended):
        return None
    return spark.read.schema(T.StructType([*CHUNKED_SERIES.fields, T.StructField("batch", T.LongType())])).parquet(appended)


def read_series_table(spark: SparkSession, stored: DataFrame, appended: str) -> DataFrame:
    """The keyed table: the initial rows plus every appended batch."""
    table, added = stored.select(*S.READING_FIELDS), read_appended(spark, appended)
    return table if added is None else table.unionByName(added.select(*S.READING_FIELDS))


def start_series(records: DataFrame, stored: DataFrame, appended: str, rejected: str, checkpoint: str,
                 trigger: Trigger | None = None, name: str | None = None, decoded: bool = False) -> StreamingQuery:
    """Input topic stream -> new keys appended to the hour-chunked table.

    Batch N is compared with the table as it stood before batch N (initial rows
    plus batches < N), and writes ``appended/batch=N`` once: replaying a batch
    never adds rows twice. Only the hours that occur in a batch are read from the
    table, so one reading with a far-off time does not widen the rest.
    Incomplete rows are written to ``rejected/batch=N`` with their reason.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        readings = (spread_rows(batch) if decoded else R.decode_readings(spread_rows(batch))).select(
            *S.READING_FIELDS).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            accepted, bad = SE.split_complete(readings)
            save_batch(bad, rejected, batch_id)
            hours = SE.hours_of(accepted)
            nearby = SE.stored_in_hours(SE.with_chunk(stored.select(*S.READING_FIELDS)), hours)
            added = read_appended(spark, appended)
            if added is not None:
                nearby = nearby.unionByName(SE.stored_in_hours(added.where(F.col("batch") < batch_id), hours).drop("batch"))
            # Same layout as the batch writer: range slices of (hour, device, time), so a
            # busy hour is split over tasks.
            write_once(spark, appended, batch_name(batch_id),
                       lambda path: write_series_chunks(SE.new_rows(accepted, nearby), path, mode="overwrite"))
        finally:
            readings.unpersist()

    return _start(records, write, checkpoint, trigger or {"processingTime": "3 seconds"}, name)


# ---------------------------------------------------------------- notifier

def start_notifications(alert_records: DataFrame, subscribers: LiveDimension, outbox: str, checkpoint: str,
                        trigger: Trigger | None = None, name: str | None = None,
                        decoded: bool = False) -> StreamingQuery:
    """Alert topic stream -> outbox rows in ``outbox/batch=N``, one per (valid alert, recipient)."""

    def notify(batch: DataFrame, batch_id: int) -> None:
        alerts = spread_rows(batch) if decoded else R.decode_alerts(spread_rows(batch)).where("valid")
        save_batch(J.outbox_rows(alerts, subscribers.snapshot()), outbox, batch_id)

    return _start(alert_records, notify, checkpoint, trigger or {"availableNow": True}, name)


def start_dated_notifications(alert_records: DataFrame, members: LiveDimension, outbox: str, checkpoint: str,
                              trigger: Trigger | None = None, name: str | None = None) -> StreamingQuery:
    """Like :func:`start_notifications`, but each alert goes to the chats subscribed when it arrived.

    ``members`` holds :func:`fluxguard.operators.history.memberships`, reloaded while the
    stream runs. The spans decide by arrival time, so the cut into batches does not matter.
    """

    def notify(batch: DataFrame, batch_id: int) -> None:
        alerts = R.decode_alerts(spread_rows(batch), carry=(H.ARRIVAL,)).where("valid")
        save_batch(H.fan_out_as_of(render_notifications(alerts), members.snapshot()), outbox, batch_id)

    return _start(alert_records, notify, checkpoint, trigger or {"availableNow": True}, name)


# ---------------------------------------------------------------- stateful streams

def start_windowed_alert_counts(alerts: DataFrame, updates: str, checkpoint: str, minutes: int = 10,
                                trigger: Trigger | None = None, name: str | None = None) -> StreamingQuery:
    """Alerts per device in tumbling event-time windows, kept in checkpointed state.

    There is no watermark, so a late alert still updates its window; each batch
    writes the windows it changed (update mode) into ``updates/batch=N``.
    """
    use_disk_state(alerts.sparkSession)
    counts = alerts.groupBy("device_id", F.window("src_timestamp", f"{minutes} minutes")).agg(
        F.count(F.lit(1)).alias("alerts"))
    shaped = counts.select("device_id", F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "alerts")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(updates, batch_id))

    writer = shaped.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_window_counts(spark: SparkSession, updates: str) -> DataFrame:
    """Current count of every window: the value from the latest batch that updated it."""
    df = spark.read.parquet(updates)
    return df.groupBy("device_id", "window_start").agg(
        F.max_by(F.struct("window_end", "alerts"), "batch").alias("_v")).select(
        "device_id", "window_start", "_v.window_end", "_v.alerts")


def start_dedup(records: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None,
                name: str | None = None) -> StreamingQuery:
    """Complete readings, one per (device, metric, source time) across the whole stream.

    Seen keys live in checkpointed state with no watermark, so a repeat is
    recognised however late it comes; output goes through the file sink, once.
    """
    use_disk_state(records.sparkSession)
    readings = R.decode_readings(records).select(*S.READING_FIELDS)
    complete = readings.where(F.col("device_id").isNotNull() & F.col("metric_name").isNotNull()
                              & F.col("metric_value").isNotNull() & F.col("src_timestamp").isNotNull())
    unique = complete.dropDuplicates(S.SERIES_KEY)
    writer = unique.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------- generic forms

def start_with_live_dimensions(stream: DataFrame, dimensions: dict[str, LiveDimension],
                               transform: Callable[..., DataFrame], out: str, checkpoint: str,
                               trigger: Trigger | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``transform(batch, **snapshots)`` on every micro-batch with the current
    snapshot of each named dimension, writing the result to ``out/batch=N``.

    Each batch sees one consistent snapshot per dimension (refreshed by age), and a
    retried batch leaves its complete folder as it is.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        snapshots = {key: dim.snapshot() for key, dim in dimensions.items()}
        save_batch(transform(spread_rows(batch), **snapshots), out, batch_id)

    return _start(stream, run, checkpoint, trigger or {"availableNow": True}, name)


def start_routed(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], route: str, out: str,
                 checkpoint: str, trigger: Trigger | None = None, name: str | None = None) -> StreamingQuery:
    """Feed several outputs from one query: ``transform`` gives every row a value in the
    ``route`` column, and each batch is written once, partitioned by it, so every row
    lands in exactly one output (``out/batch=N/<route>=<value>``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        save_batch(transform(spread_rows(batch)), out, batch_id, by=route)

    return _start(stream, run, checkpoint, trigger or {"availableNow": True}, name)
