"""Decoding topic records into readings and alerts, and encoding them back.

Each record's JSON value is parsed once, by the JVM, into VARIANT fields;
typing rules are then plain column expressions. No record is ever dropped:
a value that is null, empty, malformed or not a JSON object decodes to nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.functions import json_fields as J
from fluxguard.functions.text import iso_micros_text

_SIGNED_JSON = J.variant_struct_schema(S.SIGNED_FIELDS)
_ALERT_JSON = J.variant_struct_schema(S.READING_FIELDS + ["thresholds", "alert_type"])


def _parse(value, schema: str):
    """The named fields of a record value."""
    return _one_object(value, f"struct<{schema}, _end string>")


def _one_object(value, element: str):
    """Parse a record value; only text that is one JSON object is parsed.

    The JSON reader stops after the first complete value. So the text is read as the
    first element of an array that ends with the text's own hash: whatever else the text
    holds than one object, the array then has another length or another end, and the
    record gives all nulls.
    """
    core = F.btrim(value, F.lit(" \t\n\r"))
    one_object = core.startswith("{") & core.endswith("}")
    seal = F.xxhash64(value).cast("string")
    found = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":"'), seal, F.lit('"}]')),
                        f"array<{element}>", J.STRICT_JSON)
    # As a lambda's argument, the parse result is computed once however often it is used.
    whole = F.transform(F.array(found), lambda a: F.when((F.size(a) == 2) & (a[1]["_end"].cast("string") == seal), a[0]))
    return F.when(one_object, whole[0])


def _settled(fields: list) -> F.Column:
    """Decoded fields as columns that filters are not moved below: a filter on several of
    them would otherwise parse each record once per condition."""
    return F.inline_outer(F.array(F.struct(*fields)))


def _facts(names: list[str]) -> list:
    """Stage one: the parse result split into per-field type name, text and value."""
    cols = []
    for n in names:
        v = F.col(f"_j.{n}")
        cols += J.facts(v, f"_{n}") + [v.alias(f"_{n}_v")]
    return cols


def _k(n):
    return F.col(f"_{n}_kind")


def _t(n):
    return F.col(f"_{n}_text")


def _v(n):
    return F.col(f"_{n}_v")


def _reading_columns(raw: str) -> list:
    return [
        J.string_field(_k("device_id"), _t("device_id")).alias("device_id"),
        J.string_field(_k("metric_name"), _t("metric_name")).alias("metric_name"),
        J.double_field(_k("metric_value"), _t("metric_value"), _v("metric_value"), F.col(raw),
                       "metric_value").alias("metric_value"),
        J.timestamp_field(_k("src_timestamp"), _t("src_timestamp"), _v("src_timestamp")).alias("src_timestamp"),
    ]


def decode_signed_readings(records: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Topic records -> kafka_partition, kafka_offset, the five signed fields and ``raw``."""
    return decode_signed_with(records, keep_raw=keep_raw)


def decode_signed_with(records: DataFrame, keep_raw: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`decode_signed_readings`, carrying extra record columns (e.g. ``kafka_ts``) at the end."""
    parsed = records.select(
        *S.RECORD_KEY, *carry, F.col("value").alias("raw"), _parse(F.col("value"), _SIGNED_JSON).alias("_j")
    ).select(*S.RECORD_KEY, *carry, "raw", *_facts(S.SIGNED_FIELDS))
    fields = [*_reading_columns("raw"), J.string_field(_k("signature"), _t("signature")).alias("signature")]
    return parsed.select(*S.RECORD_KEY, "raw", *carry, _settled(fields)).select(
        *S.RECORD_KEY, *S.SIGNED_FIELDS, *(["raw"] if keep_raw else []), *carry)


def decode_readings(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Topic records -> kafka_partition, kafka_offset and the four reading fields.

    The signature and any other JSON field are ignored, and no raw text is kept.
    """
    reading_json = J.variant_struct_schema(S.READING_FIELDS)
    parsed = records.select(*S.RECORD_KEY, *carry, "value", _parse(F.col("value"), reading_json).alias("_j")).select(
        *S.RECORD_KEY, *carry, "value", *_facts(S.READING_FIELDS))
    return parsed.select(*S.RECORD_KEY, *carry, _settled(_reading_columns("value"))).select(
        *S.RECORD_KEY, *S.READING_FIELDS, *carry)


def payload_fields(records: DataFrame) -> DataFrame:
    """Topic records -> one row per top-level JSON field name and type: ``records`` that have
    it, their distinct ``devices``, and the first and last arrival.

    Only values that are one JSON object count. A field given twice in an object counts
    once per type. Records are first counted per device, so a common field or a busy
    device never gathers in one task.
    """
    signed = decode_signed_with(records, carry=("kafka_ts",))
    entries = F.map_entries(_one_object(F.col("raw"), "map<string, variant>"))
    typed = F.array_distinct(F.transform(entries, lambda e: F.struct(e["key"].alias("field"), J.type_name(e["value"]).alias("json_type"))))
    fields = signed.select("device_id", "kafka_ts", F.inline(typed))
    per_device = fields.groupBy("field", "json_type", "device_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("kafka_ts").alias("_first"), F.max("kafka_ts").alias("_last"))
    return per_device.groupBy("field", "json_type").agg(
        F.sum("_n").alias("records"), F.count("device_id").alias("devices"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))


def decode_alerts(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Alert topic records -> typed alerts with nested bounds and a ``valid`` flag.

    ``valid`` holds when device and metric are present, the thresholds object is
    present, and the type is exactly one of the two known alert types.
    """
    names = S.READING_FIELDS + ["thresholds", "alert_type"]
    parsed = records.select(*S.RECORD_KEY, *carry, "value", _parse(F.col("value"), _ALERT_JSON).alias("_j")).select(
        *S.RECORD_KEY, *carry, "value", *_facts(names))
    fields = [
        *_reading_columns("value"),
        J.object_field(_k("thresholds"), _v("thresholds"), ["lower", "upper"]).alias("thresholds"),
        J.string_field(_k("alert_type"), _t("alert_type")).alias("alert_type"),
    ]
    decoded = parsed.select(*S.RECORD_KEY, *carry, _settled(fields))
    valid = (
        F.col("device_id").isNotNull()
        & F.col("metric_name").isNotNull()
        & F.col("thresholds").isNotNull()
        & F.coalesce(F.col("alert_type").isin(*S.ALERT_TYPES), F.lit(False))
    )
    return decoded.select(*S.RECORD_KEY, *names, valid.alias("valid"), *carry)


def _json_value(fields: list) -> F.Column:
    """JSON text of a struct; ``to_json`` leaves null fields out and writes NaN and
    the infinities as the quoted texts that the decoder reads back as doubles."""
    return F.to_json(F.struct(*fields))


def signed_reading_json() -> F.Column:
    """The topic value of a signed reading, built from the row's own columns."""
    return _json_value([
        F.col("device_id"),
        F.col("metric_name"),
        F.col("metric_value"),
        iso_micros_text(F.col("src_timestamp")).alias("src_timestamp"),
        F.col("signature"),
    ])


def alert_json() -> F.Column:
    """The alert-topic value of an alert row; null bounds are left out of ``thresholds``."""
    return _json_value([
        F.col("device_id"),
        F.col("metric_name"),
        F.col("metric_value"),
        iso_micros_text(F.col("src_timestamp")).alias("src_timestamp"),
        F.col("thresholds"),
        F.col("alert_type"),
    ])


def encode_records(readings: DataFrame) -> DataFrame:
    """Signed readings -> (kafka_partition, kafka_offset, key, value) records.

    The key is null; timestamps are written with all six fraction digits so a
    record decodes back to exactly the same microsecond.
    """
    return readings.select(*S.RECORD_KEY, F.lit(None).cast("string").alias("key"), signed_reading_json().alias("value"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts -> alert-topic records; null bounds are omitted, so thresholds may be ``{}``."""
    return alerts.select(*S.RECORD_KEY, F.lit(None).cast("string").alias("key"), alert_json().alias("value"))
