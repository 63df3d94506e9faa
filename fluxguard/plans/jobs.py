"""The end-to-end jobs, batch form.

Each job computes its verdicts once and writes all of its outputs from that
single pass: a job's outputs are partitions of one written table, so a record
can never reach two outputs or none, and a retried job overwrites its own
folder instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fluxguard import schemas as S
from fluxguard.operators import records as R
from fluxguard.operators import series as SE
from fluxguard.operators.notifications import fan_out, render_notifications
from fluxguard.operators.thresholds import raise_alerts, with_thresholds
from fluxguard.operators.verification import verify_with_keys, signing_keys
from fluxguard.sources.series_store import write_series_chunks

VERIFIED_ROUTE = "verified"
DEAD_ROUTE = "dead_letter"
CHECKED_COLUMNS = S.RECORD_KEY + S.SIGNED_FIELDS + ["status", "raw"]
ALERT_COLUMNS = S.RECORD_KEY + S.READING_FIELDS + ["thresholds", "alert_type"]
OUTBOX_COLUMNS = S.RECORD_KEY + ["chat_id", "message"]


def check_records(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Raw topic records -> decoded, judged rows (the verification verdict)."""
    decoded = R.decode_signed_readings(records)
    return verify_with_keys(decoded, keys).select(*CHECKED_COLUMNS)


def routed(checked: DataFrame) -> DataFrame:
    """Add ``route`` and, for verified rows, the verified-topic ``value`` (JSON, six-digit times)."""
    is_verified = F.col("status") == S.STATUS_VERIFIED
    return checked.select(
        *CHECKED_COLUMNS,
        F.when(is_verified, R.signed_reading_json()).alias("value"),
        F.when(is_verified, F.lit(VERIFIED_ROUTE)).otherwise(F.lit(DEAD_ROUTE)).alias("route"),
    )


def write_verification(records: DataFrame, devices: DataFrame, out: str) -> None:
    """Verifier job: one pass writes ``route=verified`` and ``route=dead_letter``."""
    write_checked(check_records(records, signing_keys(devices)), out)


def write_checked(checked: DataFrame, out: str) -> None:
    """Judged rows into the verified and the dead-letter route of ``out``."""
    routed(checked).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("route").parquet(out)


def read_verification(spark: SparkSession, out: str, route: str | None = None) -> DataFrame:
    """Read back a verification output, optionally one route of it."""
    df = spark.read.parquet(out)
    if route:
        df = df.where(F.col("route") == route)
    return df


def alerts_from_readings(readings: DataFrame, devices: DataFrame, params: DataFrame) -> DataFrame:
    """Decoded readings -> typed alerts (thresholder job core)."""
    return raise_alerts(with_thresholds(readings, devices, params)).select(*ALERT_COLUMNS)


def write_alerts(alerts: DataFrame, out: str) -> None:
    """Alert topic output: the alert columns plus the JSON record value (null bounds omitted)."""
    alerts.select(*ALERT_COLUMNS, R.alert_json().alias("value")).write.mode("overwrite").parquet(out)


def outbox_rows(alerts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Valid alerts -> one outbox row per (alert, recipient) with the rendered message."""
    return fan_out(render_notifications(alerts), subscribers).select(*OUTBOX_COLUMNS)


def write_series_batch(batch: DataFrame, stored: DataFrame, table: str, rejected: str) -> None:
    """Series writer: set incomplete rows aside with the reason, append only new keys
    into the hour-chunked table. Of the stored rows only the batch's hours are read.

    The decoded batch feeds two writes (and the chunk writer's range sample), so
    it is decoded once and kept for the duration of the job.
    """
    readings = batch.select(*S.READING_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, bad = SE.split_complete(readings)
        bad.write.mode("overwrite").parquet(rejected)
        nearby = SE.stored_in_hours(SE.with_chunk(stored.select(*S.READING_FIELDS)), SE.hours_of(accepted))
        write_series_chunks(SE.new_rows(accepted, nearby), table, mode="append")
    finally:
        readings.unpersist()
