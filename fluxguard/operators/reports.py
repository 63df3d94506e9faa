"""Operational reports over the topics, the registry and the time-series table.

All of them are keyed aggregations that combine map-side before the shuffle,
so a hot device or metric costs a partial aggregate per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, lookup
from fluxguard.operators.order_stats import kth_smallest
from fluxguard.operators.scans import consecutive_gaps, sessions
from fluxguard.operators.thresholds import model_rules

MICROS = 1_000_000


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(MICROS))


# ---------------------------------------------------------------- topic health

def dead_letter_report(checked: DataFrame) -> DataFrame:
    """Per (device_id, status) of rejected records: count, first and last ``kafka_ts``."""
    return checked.where(F.col("status") != S.STATUS_VERIFIED).groupBy("device_id", "status").agg(
        F.count(F.lit(1)).alias("records"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen"))


def fold_id(c: Column) -> Column:
    """Device id compared loosely: surrounding white space trimmed, letter case folded
    (lower-casing, after mapping the lower-case letters that fold to another one)."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.translate(trimmed, "ςſµ", "σsμ"))


def unregistered_senders(decoded: DataFrame, devices: DataFrame,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Sending device ids absent from the registry, with volume and the smallest
    registered id they match after trimming and case folding."""
    senders = decoded.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen"))
    unknown = senders.join(devices.select("device_id"), "device_id", "left_anti")
    folded = devices.select(fold_id(F.col("device_id")).alias("_fold"), "device_id").groupBy("_fold").agg(
        F.min("device_id").alias("near_match"))
    return lookup(unknown.withColumn("_fold", fold_id(F.col("device_id"))), folded, ["_fold"], "left",
                  max_broadcast_rows).select("device_id", "records", "first_seen", "last_seen", "near_match")


def silent_devices(checked: DataFrame, devices: DataFrame, stored: DataFrame) -> DataFrame:
    """Registered devices without a verified record, with their last stored reading time."""
    heard = checked.where(F.col("status") == S.STATUS_VERIFIED).select("device_id").distinct()
    last = stored.groupBy("device_id").agg(F.max("src_timestamp").alias("last_stored"))
    return devices.select("device_id", "model_id").join(heard, "device_id", "left_anti").join(
        last, "device_id", "left")


def duplicate_records(records: DataFrame) -> DataFrame:
    """Value texts delivered two or more times: copies and first/last ``kafka_ts``.

    Values can be kilobytes long and are mostly unique, so repeats are first found
    on a 96-bit fingerprint (two independent hashes): that round shuffles a few
    bytes per record. Only records whose fingerprint repeats are then grouped by
    their exact text, which also rules out fingerprint collisions.
    """
    present = records.where(F.col("value").isNotNull()).select(
        "value", "kafka_ts", F.xxhash64("value").alias("_h1"), F.hash("value").alias("_h2"))
    repeated = present.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    candidates = present.join(repeated, ["_h1", "_h2"], "left_semi")
    return candidates.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen")
    ).where(F.col("copies") >= 2)


def arrival_lag_report(decoded: DataFrame) -> DataFrame:
    """Per device: readings, late (> 1 h) and future arrivals, lower-median and max lag (s).

    The topic is reduced once to the number of readings per device and lag; all figures
    come from those counts, whose exchange Spark reuses.
    """
    lag_us = F.unix_micros("kafka_ts") - F.unix_micros("src_timestamp")
    counts = decoded.where(F.col("device_id").isNotNull() & F.col("src_timestamp").isNotNull() & F.col("kafka_ts").isNotNull()) \
        .groupBy("device_id", lag_us.alias("_lag_us")).agg(F.count(F.lit(1)).alias("_c"))
    lag = F.col("_lag_us").cast("double") / F.lit(float(MICROS))
    stats = counts.groupBy("device_id").agg(
        F.sum("_c").alias("readings"),
        F.sum(F.when(lag > 3600.0, F.col("_c")).otherwise(0)).alias("late_readings"),
        F.sum(F.when(lag < 0.0, F.col("_c")).otherwise(0)).alias("future_readings"),
        F.max(lag).alias("max_lag"),
    )
    median = kth_smallest(counts, ["device_id"], "_lag_us", F.ceil(F.col("_n") / F.lit(2)), MICROS, "_c").select(
        "device_id", (F.col("kth").cast("double") / F.lit(float(MICROS))).alias("median_lag"))
    return stats.join(median, "device_id").select(
        "device_id", "readings", "late_readings", "future_readings", "median_lag", "max_lag")


def ambiguous_payloads(checked_with_payload: DataFrame) -> DataFrame:
    """Signed payload texts of verified records shared by two or more distinct readings.

    Such payloads are rare, so they are first found on fingerprints: per payload
    hash, the smallest and largest reading hash (one map-side aggregate over a
    few bytes per record). Only payloads whose reading hashes differ are then
    grouped exactly, which also removes any fingerprint false positive.
    """
    verified = checked_with_payload.where(F.col("status") == S.STATUS_VERIFIED).select(
        "payload", *S.READING_FIELDS,
        F.xxhash64("payload").alias("_hp"), F.xxhash64(*S.READING_FIELDS).alias("_hr"))
    suspects = verified.groupBy("_hp").agg(F.min("_hr").alias("_lo"), F.max("_hr").alias("_hi")).where(
        F.col("_lo") != F.col("_hi")).select("_hp")
    shared = verified.join(suspects, "_hp", "left_semi")
    per_reading = shared.groupBy("payload", *S.READING_FIELDS).agg(F.count(F.lit(1)).alias("_r"))
    return per_reading.groupBy("payload").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_r").alias("records")).where(F.col("readings") >= 2)


def heavy_hitter_devices(decoded: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Devices sending at least ``min_share`` of the records that name a device.

    Counts per device are exact and combine map-side; the total is a scalar
    subquery over the same counts, so the topic is read once and no step sees more than one device's partial count.
    """
    named = decoded.where(F.col("device_id").isNotNull())
    per_device = named.groupBy("device_id").agg(F.count(F.lit(1)).alias("_c"))
    total = per_device.agg(F.sum("_c")).scalar()
    return per_device.select("device_id", (F.col("_c") / total).alias("approx_share")).where(
        F.col("approx_share") >= min_share)


def approx_distinct_devices_hourly(decoded: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC hour of arrival: HyperLogLog estimate of distinct sending device ids."""
    return decoded.where(F.col("device_id").isNotNull()).groupBy(
        F.date_trunc("hour", "kafka_ts").alias("hour")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_devices"))


# ---------------------------------------------------------------- time-series dashboards

def _finite_or_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def hourly_rollup(series: DataFrame) -> DataFrame:
    """Per (device, metric, UTC hour): count, and min/max/mean over non-NaN values."""
    v = _finite_or_null(F.col("metric_value"))
    return series.groupBy("device_id", "metric_name", F.date_trunc("hour", "src_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"))


def daily_device_summary(series: DataFrame) -> DataFrame:
    """Per (device, UTC day): readings, distinct metrics, first and last reading time."""
    return series.groupBy("device_id", F.to_date("src_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("metric_name").alias("metrics"),
        F.min("src_timestamp").alias("first_reading"), F.max("src_timestamp").alias("last_reading"))


def latest_readings(series: DataFrame) -> DataFrame:
    """Most recent timestamp and value of every (device, metric)."""
    return series.groupBy("device_id", "metric_name").agg(
        F.max("src_timestamp").alias("last_timestamp"),
        F.max_by("metric_value", "src_timestamp").alias("last_value"))


def series_gaps(series: DataFrame, min_seconds: float = 900.0) -> DataFrame:
    """Silences longer than ``min_seconds`` between consecutive readings of a series."""
    return consecutive_gaps(series, ["device_id", "metric_name"], "src_timestamp", min_seconds)


def value_quantiles(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per metric: non-NaN count and approximate p50, p95, p99 (rank error <= n/accuracy)."""
    v = _finite_or_null(F.col("metric_value"))
    q = F.percentile_approx(v, [0.5, 0.95, 0.99], accuracy)
    return series.groupBy("metric_name").agg(F.count(v).alias("readings"), q.alias("_q")).select(
        "metric_name", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- alert dashboards

def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Alerts per device, metric, UTC day of the reading and alert type."""
    return alerts.groupBy("device_id", "metric_name", F.to_date("src_timestamp").alias("day"), "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"))


def top_alerting_devices(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` devices with the most alerts; ties broken by device id.

    Counting is a keyed aggregate; the top-n is taken from the per-device counts
    by Spark's bounded top-k (a limit over a sort), which keeps n rows per task.
    """
    counts = alerts.groupBy("device_id").agg(F.count(F.lit(1)).alias("alerts"))
    top = counts.orderBy(F.col("alerts").desc(), F.col("device_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("device_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "device_id", "alerts")


def alert_episodes(alerts: DataFrame, max_gap_seconds: float = 600.0) -> DataFrame:
    """Runs of a series' alerts where each follows the previous within ``max_gap_seconds``."""
    keyed = alerts.select("device_id", "metric_name", "src_timestamp", "alert_type").where(
        F.col("src_timestamp").isNotNull())
    with_session = sessions(keyed, ["device_id", "metric_name"], "src_timestamp", max_gap_seconds)
    return with_session.groupBy("device_id", "metric_name", F.col("session_start").alias("episode_start")).agg(
        F.max("src_timestamp").alias("episode_end"), F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("alert_type") == S.ALERT_UPPER, 1)).alias("upper_alerts"))


def breach_margins(alerts: DataFrame) -> DataFrame:
    """How far each alert's value lies beyond the broken bound, absolute and relative."""
    upper = F.col("alert_type") == S.ALERT_UPPER
    bound = F.when(upper, F.col("thresholds.upper")).otherwise(F.col("thresholds.lower"))
    margin = F.when(upper, F.col("metric_value") - bound).otherwise(bound - F.col("metric_value"))
    return alerts.select("kafka_partition", "kafka_offset", "alert_type", margin.alias("margin"),
                         F.when(bound != 0.0, margin / F.abs(bound)).alias("relative_margin"))


def rule_coverage(decoded: DataFrame, devices: DataFrame, params: DataFrame,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Per (model, metric) seen in readings of registered devices: volume and which rules exist."""
    models = devices.select("device_id", "model_id")
    seen = decoded.where(F.col("metric_name").isNotNull()).join(
        bounded_broadcast(models, max_broadcast_rows), "device_id", "inner")
    counts = seen.groupBy("model_id", "metric_name").agg(F.count(F.lit(1)).alias("readings"))
    rules = model_rules(params).select("model_id", "metric_name", F.col("lower").isNotNull().alias("has_lower"),
                                       F.col("upper").isNotNull().alias("has_upper"))
    return counts.join(rules, ["model_id", "metric_name"], "left").select(
        "model_id", "metric_name", "readings", F.coalesce("has_lower", F.lit(False)).alias("has_lower"),
        F.coalesce("has_upper", F.lit(False)).alias("has_upper"))


def alert_rate_by_model(bounded: DataFrame) -> DataFrame:
    """Per (model, metric): guarded readings and how many broke the upper or lower limit.

    ``bounded`` is readings with ``lower``, ``upper`` and ``model_id`` (null when unregistered).
    """
    v = F.col("metric_value")
    guarded = bounded.where(F.col("model_id").isNotNull() & v.isNotNull() & ~F.isnan(v)
                            & (F.col("lower").isNotNull() | F.col("upper").isNotNull()))
    up = F.col("upper").isNotNull() & (v > F.col("upper"))
    low = ~F.coalesce(up, F.lit(False)) & F.col("lower").isNotNull() & (v < F.col("lower"))
    agg = guarded.groupBy("model_id", "metric_name").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(up, 1)).alias("upper_alerts"),
        F.count(F.when(low, 1)).alias("lower_alerts"))
    return agg.withColumn("alert_rate", (F.col("upper_alerts") + F.col("lower_alerts")) / F.col("readings"))


def device_health(judged: DataFrame, devices: DataFrame) -> DataFrame:
    """One line per registered device: verified, rejected, alerts on verified readings
    and last verified time.

    ``judged`` holds every record with its ``status`` and its ``lower``/``upper``
    bounds, so all four figures come from one aggregation pass.
    """
    from fluxguard.operators.thresholds import alert_type_expr
    verified = F.col("status") == S.STATUS_VERIFIED
    alerted = verified & alert_type_expr(F.col("metric_value"), F.col("lower"), F.col("upper")).isNotNull()
    traffic = judged.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.when(verified, 1)).alias("verified"),
        F.count(F.when(F.col("status").isin(S.STATUS_INCOMPLETE, S.STATUS_BAD_SIGNATURE), 1)).alias("rejected"),
        F.count(F.when(alerted, 1)).alias("alerts"),
        F.max(F.when(verified, F.col("src_timestamp"))).alias("last_verified"))
    out = devices.select("device_id").join(traffic, "device_id", "left")
    return out.select("device_id", F.coalesce("verified", F.lit(0)).cast("bigint").alias("verified"),
                      F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                      F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"), "last_verified")


def notification_volume(valid_alerts: DataFrame, subscribers: DataFrame,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Outbox messages per (chat_id, UTC day of the alert record's arrival).

    Every recipient receives every valid alert, so per-day alert counts are
    computed once and then attached to each recipient, without building the outbox.
    """
    from fluxguard.operators.notifications import recipients
    per_day = valid_alerts.groupBy(F.to_date("kafka_ts").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    return per_day.crossJoin(bounded_broadcast(recipients(subscribers), max_broadcast_rows)).select(
        "chat_id", "day", "messages")


def verification_rate_hourly(checked: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: records, and how many ended in each status."""
    status = F.col("status")
    return checked.groupBy(F.date_trunc("hour", "kafka_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(status == S.STATUS_VERIFIED, 1)).alias("verified"),
        F.count(F.when(status == S.STATUS_INCOMPLETE, 1)).alias("incomplete"),
        F.count(F.when(status == S.STATUS_UNREGISTERED, 1)).alias("unregistered"),
        F.count(F.when(status == S.STATUS_BAD_SIGNATURE, 1)).alias("bad_signature"),
    ).withColumn("verified_share", F.col("verified") / F.col("records"))


def metric_name_variants(decoded: DataFrame, devices: DataFrame, params: DataFrame,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Metric names of registered devices' readings that match no rule of the device's
    model exactly but do after trimming and case folding: readings that go unguarded
    only because of how the metric is spelled."""
    models = devices.select("device_id", "model_id")
    seen = decoded.where(F.col("metric_name").isNotNull()).join(
        bounded_broadcast(models, max_broadcast_rows), "device_id", "inner").groupBy("model_id", "metric_name").agg(
        F.count(F.lit(1)).alias("readings"))
    rule_names = model_rules(params).select("model_id", F.col("metric_name").alias("rule_metric"))
    unguarded = seen.join(rule_names.withColumnRenamed("rule_metric", "metric_name"), ["model_id", "metric_name"],
                          "left_anti")
    folded_rules = rule_names.withColumn("_fold", fold_id(F.col("rule_metric")))
    return unguarded.withColumn("_fold", fold_id(F.col("metric_name"))).join(
        folded_rules, ["model_id", "_fold"], "inner").groupBy("model_id", "metric_name").agg(
        F.first("readings").alias("readings"), F.min("rule_metric").alias("rule_metric"))


def rejected_series_summary(readings: DataFrame) -> DataFrame:
    """Readings the series writer sets aside, counted per reason (the null fields)."""
    from fluxguard.operators.series import split_complete
    _, rejected = split_complete(readings)
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("readings"))
