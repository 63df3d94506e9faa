"""The keyed time-series table: constraints, replay-safe inserts and the hour-chunk layout.

The table holds at most one row per (device_id, metric_name, src_timestamp),
all four columns NOT NULL. Inserting a batch never changes a stored row: a
stored key keeps its value; a new key takes the smallest value among its
accepted readings, NaN counting above every number (Spark's own ordering of
doubles). Running the same batch twice therefore yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S

NULL_CODES = {c: f"null_{c}" for c in S.READING_FIELDS}


def _null_codes() -> list[Column]:
    return [F.when(F.col(c).isNull(), F.lit(code)) for c, code in NULL_CODES.items()]


def _complete() -> Column:
    cond = F.lit(True)
    for c in S.READING_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_complete(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected); rejected rows carry ``reason``, the comma-joined null fields."""
    reason = F.array_join(F.filter(F.array(*_null_codes()), lambda x: x.isNotNull()), ",")
    return readings.where(_complete()), readings.where(~_complete()).withColumn("reason", reason)


def series_violations(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Each reading plus ``violations``: sorted null codes and ``duplicate_key`` when its
    complete key also belongs to another input record or to a stored row.

    Input keys and stored keys are counted together in one keyed aggregate, which
    combines map-side (a key repeated by many copies costs one partial count per
    task). Only the duplicated keys are joined back to the readings; adaptive
    execution broadcasts them once their measured size is small, and splits hot
    keys otherwise.
    """
    key_complete = F.col("device_id").isNotNull() & F.col("metric_name").isNotNull() \
        & F.col("src_timestamp").isNotNull()
    inputs = readings.where(key_complete).select(*S.SERIES_KEY, F.lit(1).alias("_in"), F.lit(0).alias("_st"))
    stored_keys = stored.select(*S.SERIES_KEY, F.lit(0).alias("_in"), F.lit(1).alias("_st"))
    counts = inputs.unionByName(stored_keys).groupBy(*S.SERIES_KEY).agg(
        F.sum("_in").alias("_n_in"), F.max("_st").alias("_stored"))
    dup = counts.where((F.col("_n_in") > 1) | ((F.col("_n_in") == 1) & (F.col("_stored") == 1))).select(
        *S.SERIES_KEY, F.lit(True).alias("_dup"))
    tagged = readings.join(dup, S.SERIES_KEY, "left")
    codes = _null_codes() + [F.when(F.col("_dup").isNotNull(), F.lit("duplicate_key"))]
    return tagged.withColumn(
        "violations", F.sort_array(F.filter(F.array(*codes), lambda x: x.isNotNull()))).drop("_dup")


def time_bounds(batch: DataFrame) -> tuple | None:
    """(earliest, latest) complete-row timestamp of a batch, or None when it has none."""
    row = batch.where(_complete()).agg(F.min("src_timestamp").alias("lo"), F.max("src_timestamp").alias("hi")).first()
    return None if row is None or row.lo is None else (row.lo, row.hi)


def hours_of(batch: DataFrame) -> list[int]:
    """The distinct hours of a batch's complete rows, as epoch seconds of their starts."""
    hours = batch.where(_complete()).select(F.unix_seconds(hour_chunk(F.col("src_timestamp"))).alias("hour")).distinct()
    return sorted(r.hour for r in hours.collect())


def stored_in_hours(chunked: DataFrame, hours: list[int]) -> DataFrame:
    """Stored rows of these hours: the filter on ``chunk`` prunes folders, the one on time skips row groups."""
    if not hours:
        return chunked.limit(0)
    first, end = F.timestamp_seconds(F.lit(hours[0])), F.timestamp_seconds(F.lit(hours[-1] + 3600))
    return chunked.where(F.unix_seconds("chunk").isin(hours) & (F.col("src_timestamp") >= first) & (F.col("src_timestamp") < end))


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of a batch to append: complete rows whose key is not stored yet, one per
    key with the smallest value. The stored side is read for its keys only."""
    accepted = batch.where(_complete()).select(*S.READING_FIELDS)
    per_key = accepted.groupBy(*S.SERIES_KEY).agg(F.min("metric_value").alias("metric_value"))
    return per_key.join(stored.select(*S.SERIES_KEY), S.SERIES_KEY, "left_anti").select(*S.READING_FIELDS)


def merge_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The table after inserting ``batch``: every stored row unchanged plus :func:`new_rows`."""
    return stored.select(*S.READING_FIELDS).unionByName(new_rows(batch, stored))


def hour_chunk(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``: the series table's chunk."""
    return F.date_trunc("hour", ts)


def with_chunk(series: DataFrame) -> DataFrame:
    """Readings with their ``chunk`` column."""
    return series.withColumn("chunk", hour_chunk(F.col("src_timestamp")))
