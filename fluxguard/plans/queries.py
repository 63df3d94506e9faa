"""Named batch queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``raw_records``, ``alert_records``, ``device_registry``, ``model_params``,
``stored_series``, ``subscribers``, ``device_requests``, ``param_changes``,
``subscription_requests``; one Parquet file or folder each) and returns a
DataFrame. Jobs that write outputs do so under the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.operators import records as R
from fluxguard.operators import registry as REG
from fluxguard.operators import reports as REP
from fluxguard.operators import series as SE
from fluxguard.operators.calibration import calibrate_thresholds as _calibrate
from fluxguard.operators.ewma import ewma_baseline as _ewma
from fluxguard.operators.thresholds import device_rules as _device_rules
from fluxguard.operators.thresholds import limits_on_day, with_thresholds
from fluxguard.operators.verification import payload_text, sign_readings as _sign, signing_keys, verify_with_keys
from fluxguard.plans import jobs as J
from fluxguard.session import configure, fresh_path, work_dir
from fluxguard.sources import series_store as STORE
from fluxguard.sources.tables import load_table

# Parameters of the dashboard queries: the day of the limits report, and the
# devices and half-open UTC range of the range read.
LIMITS_DAY = "2025-06-08"
RANGE_DEVICES = ["gw-hub-0001"]
RANGE_START = "2025-06-03 00:00:00"
RANGE_END = "2025-06-05 12:00:00"


class Tables:
    """Lazy access to the named tables of one folder."""

    # Topic tables, whose rows carry heavy per-row work (JSON parsing, HMAC) before
    # any shuffle; other tables go straight into aggregates or lookups as scanned.
    FACTS = frozenset({"raw_records", "alert_records"})

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.dir, name, spread=name in self.FACTS)


# ---------------------------------------------------------------- shared building blocks

def _checked(t: Tables, devices: DataFrame | None = None) -> DataFrame:
    """Raw records decoded and judged, with ``kafka_ts`` carried for reports."""
    decoded = R.decode_signed_with(t.raw_records, carry=("kafka_ts",))
    return verify_with_keys(decoded, signing_keys(devices if devices is not None else t.device_registry))


def _alerts(t: Tables, readings: DataFrame | None = None) -> DataFrame:
    readings = readings if readings is not None else R.decode_readings(t.raw_records)
    return J.alerts_from_readings(readings, t.device_registry, t.model_params)


def _valid_alerts(t: Tables, carry: tuple[str, ...] = ()) -> DataFrame:
    return R.decode_alerts(t.alert_records, carry=carry).where("valid")


# ---------------------------------------------------------------- decoding and encoding

def decode_signed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record as the five signed-reading fields plus its original text; nothing dropped."""
    return R.decode_signed_readings(Tables(spark, tables_dir).raw_records)


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record as the four reading fields, as the archive and series writers read them."""
    return R.decode_readings(Tables(spark, tables_dir).raw_records)


def decode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert record typed, with nested bounds and whether it can be notified."""
    return R.decode_alerts(Tables(spark, tables_dir).alert_records)


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded signed readings back as topic records (null key, JSON value, six-digit times)."""
    return R.encode_records(R.decode_signed_readings(Tables(spark, tables_dir).raw_records, keep_raw=False))


def encode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts as alert-topic records that decode back to the same alert."""
    return R.encode_alerts(_alerts(Tables(spark, tables_dir)))


# ---------------------------------------------------------------- verification

def verify_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verification status of every raw record."""
    return _checked(Tables(spark, tables_dir)).select(*S.RECORD_KEY, "status")


def sign_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected signature of every signable record (complete fields, registered key)."""
    t = Tables(spark, tables_dir)
    return _sign(R.decode_readings(t.raw_records), t.device_registry).select(*S.RECORD_KEY, "signature")


def verification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verifier: one pass writes the verified and dead-letter outputs; returns both."""
    t = Tables(spark, tables_dir)
    out = fresh_path(spark, "verification")
    J.write_verification(t.raw_records, t.device_registry, out)
    return J.read_verification(spark, out).select(*J.CHECKED_COLUMNS)


def reverify_after_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record judged before and after applying the batch of secret resets."""
    t = Tables(spark, tables_dir)
    rotated, _ = REG.rotate_secrets(t.device_registry, t.device_requests)
    decoded = R.decode_signed_readings(t.raw_records, keep_raw=False)
    before = verify_with_keys(decoded, signing_keys(t.device_registry)).select(
        *S.RECORD_KEY, F.col("status").alias("status_before"), *S.SIGNED_FIELDS)
    after = verify_with_keys(before, signing_keys(rotated)).select(
        *S.RECORD_KEY, "status_before", F.col("status").alias("status_after"))
    return after.withColumn("changed", F.col("status_before") != F.col("status_after"))


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-judge unregistered dead letters against the registry after a registration
    batch. Both outputs are written anew with the new verdicts, so a recovered record
    leaves the dead letters for the verified output and a retry adds nothing."""
    t = Tables(spark, tables_dir)
    out = fresh_path(spark, "verification")
    J.write_verification(t.raw_records, t.device_registry, out)
    dead = J.read_verification(spark, out, J.DEAD_ROUTE).where(F.col("status") == S.STATUS_UNREGISTERED)
    registered, _ = REG.register_devices(t.device_registry, t.device_requests)
    rejudged = verify_with_keys(dead.select(*S.RECORD_KEY, *S.SIGNED_FIELDS, "raw"), signing_keys(registered))
    others = J.read_verification(spark, out).where(F.col("status") != S.STATUS_UNREGISTERED)
    replay = fresh_path(spark, "replay")
    J.routed(others.select(*J.CHECKED_COLUMNS).union(rejudged.select(*J.CHECKED_COLUMNS))).write.partitionBy("route").parquet(replay)
    return J.read_verification(spark, replay).join(dead.select(*S.RECORD_KEY), S.RECORD_KEY, "left_semi").select(*S.RECORD_KEY, "status")


def sealed_registry_verification(spark: SparkSession, tables_dir: str, master_key: bytes | None = None) -> DataFrame:
    """Verification status of every raw record, with secrets that rest sealed and are
    opened with the master key; fails if a secret cannot be opened."""
    t = Tables(spark, tables_dir)
    key = _master_key(spark, master_key)
    sealed = _sealed_registry(spark, t.device_registry, key)
    decoded = R.decode_signed_readings(t.raw_records, keep_raw=False)
    return verify_with_keys(decoded, signing_keys(REG.load_sealed_registry(sealed, key))).select(*S.RECORD_KEY, "status")


# ---------------------------------------------------------------- thresholds and alerts

def device_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule row per registered device and metric of its model, both coefficient sets."""
    t = Tables(spark, tables_dir)
    return _device_rules(t.device_registry, t.model_params)


def device_limits_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device rule's lower and upper limit on one UTC day, with a crossed flag."""
    t = Tables(spark, tables_dir)
    return limits_on_day(_device_rules(t.device_registry, t.model_params), LIMITS_DAY)


def readings_with_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record's reading with its lower and upper limit."""
    t = Tables(spark, tables_dir)
    return with_thresholds(R.decode_readings(t.raw_records), t.device_registry, t.model_params).select(
        *S.RECORD_KEY, *S.READING_FIELDS, "lower", "upper")


def alerting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thresholder: raw_records as its input topic; alerts written as JSON records."""
    t = Tables(spark, tables_dir)
    out = fresh_path(spark, "alerts")
    J.write_alerts(_alerts(t), out)
    return spark.read.parquet(out).select(*J.ALERT_COLUMNS)


def verified_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verifier then thresholder: alerts only for verified records."""
    t = Tables(spark, tables_dir)
    out = fresh_path(spark, "verification")
    J.write_verification(t.raw_records, t.device_registry, out)
    verified = J.read_verification(spark, out, J.VERIFIED_ROUTE).select(*S.RECORD_KEY, *S.READING_FIELDS)
    alerts_out = fresh_path(spark, "alerts")
    J.write_alerts(_alerts(t, verified), alerts_out)
    return spark.read.parquet(alerts_out).select(*J.ALERT_COLUMNS)


def verified_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole chain: verify, alert, render and fan out to the outbox."""
    t = Tables(spark, tables_dir)
    alerts = verified_alerts(spark, tables_dir)
    outbox = fresh_path(spark, "outbox")
    J.outbox_rows(alerts, t.subscribers).write.mode("overwrite").parquet(outbox)
    return spark.read.parquet(outbox).select(*J.OUTBOX_COLUMNS)


def alert_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per device, metric, UTC day and type."""
    return REP.alert_counts_daily(_alerts(Tables(spark, tables_dir)))


def top_alerting_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty devices with the most alerts, ranked."""
    return REP.top_alerting_devices(_alerts(Tables(spark, tables_dir)), 20)


def _settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder; reports that read their input
    in several branches then scan the result instead of re-deriving it."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of a device metric's alerts at most ten minutes apart."""
    return REP.alert_episodes(_settled(_alerts(Tables(spark, tables_dir))))


def breach_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each alert's value lies beyond the broken bound."""
    return REP.breach_margins(_alerts(Tables(spark, tables_dir)))


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which (model, metric) pairs seen in readings have lower and upper rules."""
    t = Tables(spark, tables_dir)
    return REP.rule_coverage(R.decode_readings(t.raw_records), t.device_registry, t.model_params)


def alert_rate_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and metric: guarded readings and how often they break a limit."""
    t = Tables(spark, tables_dir)
    return REP.alert_rate_by_model(with_thresholds(R.decode_readings(t.raw_records), t.device_registry,
                                                   t.model_params))


def device_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered device: verified and rejected records, alerts and last verified time."""
    t = Tables(spark, tables_dir)
    checked = _checked(t)
    return REP.device_health(with_thresholds(checked, t.device_registry, t.model_params), t.device_registry)


# ---------------------------------------------------------------- notifications

def notification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifier: valid alerts rendered and addressed to every subscriber, into an outbox table."""
    t = Tables(spark, tables_dir)
    outbox = fresh_path(spark, "outbox")
    J.outbox_rows(_valid_alerts(t), t.subscribers).write.mode("overwrite").parquet(outbox)
    return spark.read.parquet(outbox).select(*J.OUTBOX_COLUMNS)


def notification_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox messages per subscriber and UTC day of alert arrival."""
    t = Tables(spark, tables_dir)
    return REP.notification_volume(_valid_alerts(t, carry=("kafka_ts",)), t.subscribers)


def list_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current subscribers; each chat id once."""
    return REG.list_subscribers(Tables(spark, tables_dir).subscribers)


# ---------------------------------------------------------------- registry maintenance

def list_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered devices with their attributes, never the secret."""
    return REG.list_devices(Tables(spark, tables_dir).device_registry)


def list_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All limit coefficients with their notes."""
    return Tables(spark, tables_dir).model_params.select(*S.PARAM_COLUMNS)


def _snapshot(spark: SparkSession, name: str, table: DataFrame, rejected: DataFrame) -> DataFrame:
    """Write the next snapshot and the refused requests to new locations; return the snapshot."""
    base = fresh_path(spark, name)
    rejected.write.mode("overwrite").parquet(f"{base}/rejected")
    table.write.mode("overwrite").parquet(f"{base}/snapshot")
    return spark.read.parquet(f"{base}/snapshot")


def register_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry after the batch of registrations; refused requests are written aside."""
    t = Tables(spark, tables_dir)
    table, rejected = REG.register_devices(t.device_registry, t.device_requests)
    return _snapshot(spark, "registry", table, rejected).select(*S.DEVICE_COLUMNS)


def rotate_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry after the batch of secret resets; unknown and invalid requests are written aside."""
    t = Tables(spark, tables_dir)
    table, rejected = REG.rotate_secrets(t.device_registry, t.device_requests)
    return _snapshot(spark, "registry", table, rejected).select(*S.DEVICE_COLUMNS)


def apply_device_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry after applying registrations and resets one at a time in request order."""
    t = Tables(spark, tables_dir)
    table, rejected = REG.apply_device_requests(t.device_registry, t.device_requests)
    return _snapshot(spark, "registry", table, rejected).select(*S.DEVICE_COLUMNS)


def check_param_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of each parameter change."""
    return REG.param_violations(Tables(spark, tables_dir).param_changes).select("change_id", "violations")


def upsert_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter table after upserting the valid changes (latest change per key wins)."""
    t = Tables(spark, tables_dir)
    table, rejected = REG.upsert_model_params(t.model_params, t.param_changes)
    return _snapshot(spark, "model_params", table, rejected).select(*S.PARAM_COLUMNS)


# Session setting with the base64 master key; its name keeps it out of logged settings.
MASTER_KEY_SETTING = "fluxguard.secret.masterKey"


def _master_key(spark: SparkSession, given: bytes | None) -> bytes:
    """The caller's key, else the session's. A session without one gets a random key,
    kept in the setting so that whoever owns the session can open what was sealed."""
    if given is None:
        if spark.conf.get(MASTER_KEY_SETTING, None) is None:
            spark.conf.set(MASTER_KEY_SETTING, base64.b64encode(os.urandom(32)).decode())
        given = base64.b64decode(spark.conf.get(MASTER_KEY_SETTING))
    return given


def _sealed_registry(spark: SparkSession, devices: DataFrame, key: bytes) -> DataFrame:
    path = fresh_path(spark, "sealed-registry")
    REG.seal_secrets(devices, key).write.parquet(path)
    return spark.read.parquet(path)


def seal_secrets(spark: SparkSession, tables_dir: str, master_key: bytes | None = None) -> DataFrame:
    """The registry with its secrets sealed under the master key, written and read back;
    fails if a secret does not open again."""
    key = _master_key(spark, master_key)
    sealed = _sealed_registry(spark, Tables(spark, tables_dir).device_registry, key)
    REG.load_sealed_registry(sealed, key)
    return sealed


# ---------------------------------------------------------------- time-series table

def check_series_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL and primary-key violations each decoded reading would cause in the series table."""
    t = Tables(spark, tables_dir)
    return SE.series_violations(R.decode_readings(t.raw_records), t.stored_series).select(*S.RECORD_KEY, "violations")


def _series_into_store(spark: SparkSession, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Append the batch's new keys to an hour-chunked folder; return the whole table."""
    base = fresh_path(spark, "series")
    J.write_series_batch(batch, stored, f"{base}/appended", f"{base}/rejected")
    appended = STORE.read_series_chunks(spark, f"{base}/appended").select(*S.READING_FIELDS)
    return stored.select(*S.READING_FIELDS).unionByName(appended)


def series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series writer: the keyed table after appending the raw topic's new keys."""
    t = Tables(spark, tables_dir)
    return _series_into_store(spark, R.decode_readings(t.raw_records), t.stored_series)


def verified_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verifier then series writer: the table after appending only verified readings."""
    t = Tables(spark, tables_dir)
    out = fresh_path(spark, "verification")
    J.write_verification(t.raw_records, t.device_registry, out)
    verified = J.read_verification(spark, out, J.VERIFIED_ROUTE).select(*S.READING_FIELDS)
    return _series_into_store(spark, verified, t.stored_series)


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saver: every decoded reading appended, unfiltered, to a Parquet archive."""
    t = Tables(spark, tables_dir)
    folder = fresh_path(spark, "archive")
    STORE.write_archive(R.decode_readings(t.raw_records), folder, run_id=STORE.run_id_for(t.raw_records))
    return STORE.read_archive(spark, folder)


def series_backfill_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after loading the archive written from the raw topic."""
    t = Tables(spark, tables_dir)
    folder = fresh_path(spark, "archive")
    STORE.write_archive(R.decode_readings(t.raw_records), folder, run_id=STORE.run_id_for(t.raw_records))
    return _series_into_store(spark, STORE.read_archive(spark, folder), t.stored_series)


def write_series_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored series laid out in hour chunks, read back with the chunk column."""
    t = Tables(spark, tables_dir)
    path = fresh_path(spark, "series-chunks")
    STORE.write_series_chunks(t.stored_series, path, mode="overwrite")
    return STORE.read_series_chunks(spark, path)


def read_series_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One device's stored readings in a half-open time range, read from the chunked layout."""
    t = Tables(spark, tables_dir)
    path = fresh_path(spark, "series-chunks")
    STORE.write_series_chunks(t.stored_series, path, mode="overwrite")
    return STORE.read_series_range(spark, path, RANGE_DEVICES, RANGE_START, RANGE_END)


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, metric and hour: count and min/max/mean of non-NaN values."""
    return REP.hourly_rollup(Tables(spark, tables_dir).stored_series)


def daily_device_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: readings, distinct metrics, first and last reading."""
    return REP.daily_device_summary(Tables(spark, tables_dir).stored_series)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored value of every device metric."""
    return REP.latest_readings(Tables(spark, tables_dir).stored_series)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than fifteen minutes in each device metric's series."""
    return REP.series_gaps(Tables(spark, tables_dir).stored_series)


def ewma_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially weighted baseline of every stored reading and its deviation."""
    return _ewma(Tables(spark, tables_dir).stored_series)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each metric's values."""
    return REP.value_quantiles(Tables(spark, tables_dir).stored_series)


# ---------------------------------------------------------------- topic health

def dead_letter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per sending device and reason, with first and last arrival."""
    return REP.dead_letter_report(_checked(Tables(spark, tables_dir)))


def unregistered_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sending device ids missing from the registry, with volume and a likely match."""
    t = Tables(spark, tables_dir)
    return REP.unregistered_senders(R.decode_readings(t.raw_records, carry=("kafka_ts",)), t.device_registry)


def silent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered devices without a verified record, with their last stored time."""
    t = Tables(spark, tables_dir)
    return REP.silent_devices(_checked(t), t.device_registry, t.stored_series)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts delivered more than once, with copies and time span."""
    return REP.duplicate_records(Tables(spark, tables_dir).raw_records)


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: how late readings arrive (count, late, future, lower median, max)."""
    t = Tables(spark, tables_dir)
    timed = R.decode_readings(t.raw_records, carry=("kafka_ts",)).select("device_id", "src_timestamp", "kafka_ts")
    return REP.arrival_lag_report(timed)


def ambiguous_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed payload texts shared by different verified readings."""
    checked = _checked(Tables(spark, tables_dir))
    with_payload = checked.withColumn("payload", payload_text(
        F.col("device_id"), F.col("metric_name"), F.col("metric_value"), F.col("src_timestamp")))
    return REP.ambiguous_payloads(with_payload)


def heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending at least five percent of the records."""
    return REP.heavy_hitter_devices(R.decode_readings(Tables(spark, tables_dir).raw_records))


def approx_distinct_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sending devices per hour of arrival."""
    t = Tables(spark, tables_dir)
    return REP.approx_distinct_devices_hourly(R.decode_readings(t.raw_records, carry=("kafka_ts",)))


def calibrate_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit coefficients learned from stored history, with their coverage."""
    t = Tables(spark, tables_dir)
    return _calibrate(t.stored_series, t.device_registry, t.model_params)


def verification_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival: records and how many were verified, incomplete, unregistered or badly signed."""
    return REP.verification_rate_hourly(_checked(Tables(spark, tables_dir)))


def metric_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric names that miss their model's rules only by case or surrounding spaces."""
    t = Tables(spark, tables_dir)
    return REP.metric_name_variants(R.decode_readings(t.raw_records), t.device_registry, t.model_params)


def rejected_series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the raw topic the series writer would set aside, per reason."""
    return REP.rejected_series_summary(R.decode_readings(Tables(spark, tables_dir).raw_records))
