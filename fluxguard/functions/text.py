"""Text forms of numbers and instants exactly as a JVM prints them.

Signatures are computed over these texts, so they must match byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column) -> Column:
    """``Double.toString``: ``100.0``, ``230.5``, ``1.0E7``, ``-1.0E-4``, ``NaN``.

    Spark's cast of a double to string uses the JVM's own formatting.
    """
    return value.cast("string")


def payload_timestamp_text(ts: Column) -> Column:
    """``java.sql.Timestamp.toString`` in UTC: ``2024-01-01 00:00:00.0``, ``...00:00:10.12``.

    Six fraction digits with trailing zeros removed, keeping at least one digit.
    The instant is formatted once; the fraction is trimmed with plain string
    functions (cheaper per row than a regular expression).
    """
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    head = F.substring(full, 1, 20)
    trimmed = F.call_function("rtrim", F.lit("0"), F.substring(full, 21, 6))
    return F.concat(head, F.coalesce(F.nullif(trimmed, F.lit("")), F.lit("0")))


def instant_text(ts: Column) -> Column:
    """``Instant.toString``: seconds always, then ``.fff`` or ``.ffffff`` only when
    the fraction is non-zero (the shorter that is exact), then ``Z``."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(full, r"(\.000000|000)$", ""), F.lit("Z"))


def iso_micros_text(ts: Column) -> Column:
    """ISO-8601 UTC text with all six fraction digits, used when writing records."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def markdown_escape(text: Column) -> Column:
    """Put a backslash before each MarkdownV2 special character, leaving backslash alone.

    The characters are: _ * [ ] ( ) ~ ` > < # + - = | { } . !
    """
    return F.regexp_replace(text, r"([_*\[\]()~`><#+\-=|{}.!])", r"\\$1")
