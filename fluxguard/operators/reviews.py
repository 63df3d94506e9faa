"""Reviews of stored history: what is missing, what a rule change would do, how long limits were broken,
and statistics of any time range from mergeable hourly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.operators.joins import bounded_broadcast, lookup
from fluxguard.operators.registry import upsert_model_params, valid_param_change
from fluxguard.operators.scans import with_next
from fluxguard.operators.thresholds import add_bounds, alert_type_expr, model_rules, with_thresholds

DAY_MICROS = 86_400_000_000


def reconcile_series(verified: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of verified readings that the series table lacks (``missing``) or holds with a value
    that none of these readings has (``differs``).

    Readings and stored rows are counted together, first per key and value, then per key,
    so a reading sent many times is folded before it is shuffled. Grouping takes NaN as
    equal to NaN and -0.0 as equal to 0.0.
    """
    sent = verified.select(*S.READING_FIELDS, F.lit(1).alias("_sent"), F.lit(0).alias("_stored"))
    held = stored.select(*S.READING_FIELDS, F.lit(0).alias("_sent"), F.lit(1).alias("_stored"))
    values = sent.unionByName(held).groupBy(*S.READING_FIELDS).agg(F.sum("_sent").alias("_sent"), F.max("_stored").alias("_stored"))
    is_sent, is_stored = F.col("_sent") > 0, F.col("_stored") > 0
    keys = values.groupBy(*S.SERIES_KEY).agg(
        F.max(F.when(is_stored, F.col("metric_value"))).alias("stored_value"),
        F.min(F.when(is_sent, F.col("metric_value"))).alias("sent_value"),
        F.sum("_sent").alias("records"), F.max(is_sent & is_stored).alias("_agree"))
    finding = F.when(F.col("stored_value").isNull(), F.lit("missing")).otherwise(F.lit("differs"))
    return keys.where((F.col("records") > 0) & ~F.col("_agree")).select(
        *S.SERIES_KEY, finding.alias("finding"), "stored_value", "sent_value", "records")


def param_change_impact(stored: DataFrame, devices: DataFrame, params: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (model, metric) that a valid change names: stored readings, and how many alert before and after the changes.

    Each stored row is read once and judged by both versions of its rule.
    """
    named = changes.where(valid_param_change()).select("model_id", "metric_name").distinct()
    after, _ = upsert_model_params(params, changes)
    rules = named
    for when, table in (("before", params), ("after", after)):
        version = model_rules(table).select("model_id", "metric_name", F.col("lower").alias(f"lower_{when}"), F.col("upper").alias(f"upper_{when}"))
        rules = rules.join(version, ["model_id", "metric_name"], "left")
    known = lookup(stored.select(*S.READING_FIELDS), devices.select(*S.DEVICE_ATTRIBUTES), ["device_id"], "inner")
    judged = known.join(bounded_broadcast(rules), ["model_id", "metric_name"])
    for when in ("before", "after"):
        lower, upper = f"lower_{when}", f"upper_{when}"
        judged = add_bounds(judged, [c for c in judged.columns if c not in (lower, upper)], lower, upper)
    alerts = {w: alert_type_expr(F.col("metric_value"), F.col(f"lower_{w}"), F.col(f"upper_{w}")).isNotNull() for w in ("before", "after")}
    return judged.groupBy("model_id", "metric_name").agg(
        F.count("*").alias("readings"), F.count_if(alerts["before"]).alias("alerts_before"), F.count_if(alerts["after"]).alias("alerts_after"),
        F.count_if(alerts["after"] & ~alerts["before"]).alias("started"), F.count_if(alerts["before"] & ~alerts["after"]).alias("stopped"))


def time_out_of_limits(stored: DataFrame, devices: DataFrame, params: DataFrame, longest_seconds: int = 900) -> DataFrame:
    """Per device, metric and UTC day: seconds under a limit's guard, and of these above and below the limits.

    A reading's verdict stands until the next reading of its series, but no longer than
    ``longest_seconds``. Spans are summed in whole microseconds, so row order does not matter.
    """
    judged = with_thresholds(with_next(stored.select(*S.READING_FIELDS), ["device_id", "metric_name"], "src_timestamp"), devices, params)
    guarded = (F.col("lower").isNotNull() | F.col("upper").isNotNull()) & ~F.isnan("metric_value")
    start, longest = F.unix_micros("src_timestamp"), F.lit(longest_seconds * 1_000_000)
    end = F.least(start + longest, F.coalesce(F.unix_micros("_next_ts"), start + longest))
    spans = judged.where(guarded).select(
        "device_id", "metric_name", alert_type_expr(F.col("metric_value"), F.col("lower"), F.col("upper")).alias("_type"),
        start.alias("_start"), end.alias("_end"))
    first, last = (F.floor(F.col(c) / DAY_MICROS) for c in ("_start", "_end"))
    days = spans.withColumn("_day", F.explode(F.sequence(first, last)))
    part = F.least("_end", (F.col("_day") + 1) * DAY_MICROS) - F.greatest("_start", F.col("_day") * DAY_MICROS)
    total = lambda kind: (F.sum(F.when(kind, F.col("_part")).otherwise(0)) / 1e6)
    return days.withColumn("_part", part).groupBy("device_id", "metric_name", F.date_from_unix_date(F.col("_day").cast("int")).alias("day")).agg(
        total(F.lit(True)).alias("guarded_seconds"), total(F.col("_type") == S.ALERT_UPPER).alias("above_seconds"),
        total(F.col("_type") == S.ALERT_LOWER).alias("below_seconds")).where("guarded_seconds > 0")


# Sketch sizes: rank error of quantiles about 0.4 %, standard error of distinct counts about 1.6 %.
QUANTILE_K = 800
DISTINCT_LG_K = 12


def hourly_summaries(stored: DataFrame) -> DataFrame:
    """One mergeable summary per metric and UTC hour: readings, a quantile sketch of the values and a distinct sketch of the devices.

    NaN values are left out. A late reading changes only the summary of its own hour.
    """
    return stored.where(~F.isnan("metric_value")).groupBy("metric_name", F.date_trunc("hour", "src_timestamp").alias("hour")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("metric_value", QUANTILE_K).alias("value_sketch"),
        F.hll_sketch_agg("device_id", DISTINCT_LG_K).alias("device_sketch"))


def trailing_statistics(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """For each summarised hour, statistics of the ``hours`` that end with it, from the summaries alone."""
    ends = summaries.select("metric_name", F.col("hour").alias("_end"))
    reached = summaries.withColumn("_end", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(hours - 1)), lambda k: F.timestamp_seconds(F.unix_seconds("hour") + k * 3600))))
    merged = reached.join(ends, ["metric_name", "_end"], "left_semi").groupBy("metric_name", "_end").agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("device_sketch")).cast("double").alias("approx_devices"),
        F.collect_list("value_sketch").alias("_sketches"))
    one = F.aggregate(F.slice("_sketches", 2, hours), F.col("_sketches")[0], lambda a, b: F.kll_sketch_merge_double(a, b))
    quantiles = [F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(f"p{int(q * 100)}") for q in (0.5, 0.95, 0.99)]
    return merged.withColumn("_sketch", one).select("metric_name", F.col("_end").alias("hour"), "readings", "approx_devices", *quantiles)
