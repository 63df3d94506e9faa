"""Typed field extraction from JSON objects parsed into VARIANT values.

Records are parsed once with ``from_json`` into a struct of VARIANT fields, so
the JVM parses each value a single time while the exact JSON type of every
field stays visible. That lets the decoder apply strict rules which Spark's
typed JSON reader relaxes (it would turn ``true`` into the text ``"true"``,
read ``"+INF"`` as infinity, or accept dates without a time or a zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options: standard JSON only (no single quotes, no bare NaN tokens).
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Texts a quoted number field may hold, and the doubles they stand for.
SPECIAL_DOUBLE_TEXTS = ("NaN", "Infinity", "-Infinity")

# ISO-8601 date-time with a time part and a zone: Z or an offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def variant_struct_schema(names: list[str]) -> str:
    """A ``from_json`` schema reading each named field as a VARIANT."""
    return ", ".join(f"`{n}` variant" for n in names)


def facts(v: Column, prefix: str) -> list[Column]:
    """The JSON type name and the text of a VARIANT field, computed once.

    Select these in a projection of their own; the typed fields below then
    read the two columns instead of re-inspecting the value per rule.
    """
    # Any VARIANT value casts to text, so the non-failing form is not needed here.
    return [F.schema_of_variant(v).alias(f"{prefix}_kind"), F.variant_get(v, "$", "string").alias(f"{prefix}_text")]


def type_name(v: Column) -> Column:
    """The JSON type of a VARIANT value: string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def _is_integer(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def string_field(kind: Column, text: Column) -> Column:
    """A string field: JSON text as is, a JSON number as its text, anything else null."""
    return F.when((kind == "STRING") | _is_number(kind), text)


def double_field(kind: Column, text: Column, v: Column, raw: Column | None = None, name: str | None = None) -> Column:
    """A double field: JSON numbers; quoted only ``NaN``, ``Infinity``, ``-Infinity``.

    Exact decimal texts are converted with the JVM's correctly rounded parser.
    VARIANT keeps decimals without a sign of zero, so when ``raw`` (the record
    text) and the field ``name`` are given, a literal ``-0.0`` is read back as
    negative zero, as a JVM JSON reader gives it.
    """
    number = F.when(kind == "DOUBLE", F.variant_get(v, "$", "double")).otherwise(text.cast("double"))
    if raw is not None and name is not None:
        # Nested objects may have a field of the same name.
        own = F.regexp_replace(F.regexp_replace(F.ltrim(raw).substr(2, 1 << 30), r"\{[^{}]*\}", "0"), r"\{[^{}]*\}", "0")
        negative_zero = own.rlike(r'"' + name + r'"\s*:\s*-0*(\.0*)?([eE][+-]?[0-9]+)?\s*[,}]')
        number = F.when((number == F.lit(0.0)) & kind.startswith("DECIMAL") & negative_zero,
                        F.lit(-0.0)).otherwise(number)
    return (
        F.when(_is_number(kind), number)
        .when((kind == "STRING") & text.isin(*SPECIAL_DOUBLE_TEXTS), text.cast("double"))
    )


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the range of Spark timestamps.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def timestamp_field(kind: Column, text: Column, v: Column) -> Column:
    """An instant: ISO-8601 text with zone, converted to UTC and cut to microseconds,
    or a JSON number of epoch seconds. Anything else, an invalid date or a number
    outside the timestamp range, is null."""
    seconds = F.try_variant_get(v, "$", "decimal(38,9)")
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds <= F.lit(MAX_EPOCH_SECONDS))
    from_number = F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("bigint"))
    return (
        F.when((kind == "STRING") & text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))
        .when(_is_number(kind) & in_range, from_number)
    )


def object_field(kind: Column, v: Column, names: list[str]) -> Column:
    """A nested object of double fields; null unless the value is a JSON object."""
    fields = []
    for n in names:
        inner = F.try_variant_get(v, f"$.{n}", "variant")
        inner_kind = F.schema_of_variant(inner)
        fields.append(double_field(inner_kind, F.variant_get(inner, "$", "string"), inner).alias(n))
    return F.when(kind.startswith("OBJECT"), F.struct(*fields))
