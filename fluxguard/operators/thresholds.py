"""Per-device limits and threshold alerts.

A rule joins a device (temperature, usage, install date) with its model's
coefficients for one metric. With ``age`` the calendar days from the UTC
install date to the reading's UTC date (possibly negative):

    lower = a0 + a1*environment_temp + a2*ln(usage_hours + 1) + a3*age
    upper = a0 + a1*environment_temp + a2*sqrt(usage_hours)   + a3*age

added left to right. An undefined formula (``usage_hours <= -1`` for lower,
``< 0`` for upper) or a NaN result gives a null bound, which never fires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, lookup


def model_rules(params: DataFrame) -> DataFrame:
    """model_params -> one row per (model_id, metric_name) with ``lower`` and ``upper``
    coefficient structs, null where that rule is missing. Unknown types are ignored."""
    coeffs = F.struct(*[F.col(c) for c in ("a0", "a1", "a2", "a3")])
    typed = params.where(F.col("threshold_type").isin(*S.THRESHOLD_TYPES))
    return typed.groupBy("model_id", "metric_name").agg(
        F.first(F.when(F.col("threshold_type") == "lower", coeffs), ignorenulls=True).alias("lower"),
        F.first(F.when(F.col("threshold_type") == "upper", coeffs), ignorenulls=True).alias("upper"),
    )


def device_rules(devices: DataFrame, params: DataFrame,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Registered devices x their model's rules: one row per (device_id, metric_name).

    Devices whose model has no parameters give no row; the secret is never included.
    """
    rules = bounded_broadcast(model_rules(params), max_broadcast_rows)
    return devices.select(*S.DEVICE_ATTRIBUTES).join(rules, "model_id", "inner").select(
        "device_id", "model_id", "metric_name", "environment_temp", "usage_hours", "install_date", "lower", "upper"
    )


def _defined(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def bound_expr(coeffs: Column, temp: Column, usage: Column, age: Column, kind: str) -> Column:
    """One bound from a coefficient struct; null when the rule or the formula is undefined."""
    if kind == "lower":
        usage_term = F.when(usage > F.lit(-1.0), F.log(usage + F.lit(1.0)))
    else:
        usage_term = F.when(usage >= F.lit(0.0), F.sqrt(usage))
    value = coeffs["a0"] + coeffs["a1"] * temp + coeffs["a2"] * usage_term + coeffs["a3"] * age
    return F.when(coeffs.isNotNull(), _defined(value))


def age_days(install: Column, on: Column) -> Column:
    """Calendar days from the UTC date of ``install`` to the UTC date of ``on``."""
    return F.datediff(F.to_date(on), F.to_date(install))


def with_thresholds(readings: DataFrame, devices: DataFrame, params: DataFrame,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``lower`` and ``upper`` to each reading; the row count is unchanged.

    Readings are looked up against the registry on device id, then against the
    (small, folded) model rules on (model_id, metric_name). This never
    materialises the device x metric product, and both lookups keep the
    reading side in place when the dimensions are broadcastable.
    """
    attrs = devices.select(*S.DEVICE_ATTRIBUTES)
    joined = lookup(readings, attrs, ["device_id"], "left", max_broadcast_rows)
    joined = lookup(joined, model_rules(params), ["model_id", "metric_name"], "left", max_broadcast_rows)
    return add_bounds(joined, [*readings.columns, *(c for c in ("model_id",) if c in joined.columns)])


def add_bounds(joined: DataFrame, keep: list[str], lower: str = "lower", upper: str = "upper") -> DataFrame:
    """The columns ``keep`` plus the bounds ``lower`` and ``upper`` that the looked-up coefficient
    structs of these names and the device's attributes give at the reading's time."""
    age = age_days(F.col("install_date"), F.col("src_timestamp"))
    has_time = F.col("src_timestamp").isNotNull()
    temp, usage = F.col("environment_temp"), F.col("usage_hours")
    bounds = [F.when(has_time, bound_expr(F.col(c), temp, usage, age, kind)).alias(c) for c, kind in ((lower, "lower"), (upper, "upper"))]
    return joined.select(*keep, *bounds)


def alert_type_expr(value: Column, lower: Column, upper: Column) -> Column:
    """Upper wins when both are broken; a null or NaN value, or a null bound, never fires."""
    usable = value.isNotNull() & ~F.isnan(value)
    return (
        F.when(usable & upper.isNotNull() & (value > upper), F.lit(S.ALERT_UPPER))
        .when(usable & lower.isNotNull() & (value < lower), F.lit(S.ALERT_LOWER))
    )


def classify_alerts(with_bounds: DataFrame) -> DataFrame:
    """Add ``alert_type``: upper when the value is above upper, lower when it is below lower, else null."""
    return with_bounds.withColumn("alert_type", alert_type_expr(F.col("metric_value"), F.col("lower"), F.col("upper")))


def raise_alerts(with_bounds: DataFrame) -> DataFrame:
    """Rows with bounds -> breaching rows only, with ``thresholds`` and ``alert_type``."""
    typed = classify_alerts(with_bounds)
    cols = [c for c in with_bounds.columns if c not in ("lower", "upper", "model_id")]
    out = typed.where(F.col("alert_type").isNotNull()).select(
        *cols,
        F.struct(F.col("lower").alias("lower"), F.col("upper").alias("upper")).alias("thresholds"),
        "alert_type",
    )
    return out


def limits_on_day(rules: DataFrame, day: str) -> DataFrame:
    """Every device rule's bounds as of one UTC calendar day, with a ``crossed`` flag."""
    age = F.datediff(F.to_date(F.lit(day)), F.to_date("install_date"))
    temp, usage = F.col("environment_temp"), F.col("usage_hours")
    lower = bound_expr(F.col("lower"), temp, usage, age, "lower")
    upper = bound_expr(F.col("upper"), temp, usage, age, "upper")
    out = rules.select("device_id", "metric_name", age.cast("int").alias("age_days"),
                       lower.alias("lower"), upper.alias("upper"))
    crossed = F.coalesce(F.col("lower") > F.col("upper"), F.lit(False))
    return out.withColumn("crossed", crossed)
