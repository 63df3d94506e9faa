"""Signature verification of signed readings against the device registry.

The expected signature is the lower-case hex HMAC-SHA256, keyed by the device
secret, of the UTF-8 concatenation (no separator) of four texts sorted by code
point: device id, metric name, value text and timestamp text, the latter two
as a JVM prints them. Statuses, first match wins: ``incomplete`` (a field is
null), ``unregistered`` (no registry row with exactly that id, or an empty
secret), ``bad_signature`` (case-sensitive mismatch), else ``verified``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.functions.hmac import hmac_pads, hmac_sha256_hex
from fluxguard.functions.text import double_text, payload_timestamp_text
from fluxguard.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, lookup

_PAD_COLUMNS = ["_ipad", "_opad"]


def signing_keys(devices: DataFrame) -> DataFrame:
    """Registry -> (device_id, inner pad, outer pad) for devices with a non-empty secret.

    The HMAC key schedule is done once per device here instead of once per
    reading. The pads are key material: callers drop them from every output.
    """
    usable = devices.select("device_id", "secret").where(F.octet_length("secret") > 0)
    ipad, opad = hmac_pads(F.col("secret"))
    return usable.select("device_id", ipad.alias("_ipad"), opad.alias("_opad"))


def payload_text(device_id: Column, metric_name: Column, metric_value: Column, src_timestamp: Column) -> Column:
    """The signed payload: four texts sorted ascending and joined without separator."""
    texts = F.array(device_id, metric_name, double_text(metric_value), payload_timestamp_text(src_timestamp))
    return F.array_join(F.sort_array(texts), "")


def _expected_signature() -> Column:
    payload = payload_text(F.col("device_id"), F.col("metric_name"), F.col("metric_value"), F.col("src_timestamp"))
    return hmac_sha256_hex(F.col("_ipad"), F.col("_opad"), F.encode(payload, "UTF-8"))


def _with_keys(readings: DataFrame, keys: DataFrame, max_broadcast_rows: int) -> DataFrame:
    # Lookup on exact device id; a null id never matches.
    return lookup(readings, keys, ["device_id"], "left", max_broadcast_rows)


def sign_readings(readings: DataFrame, devices: DataFrame,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Expected signature of each signable reading (four fields present, device has a key).

    Returns the reading's own columns (except any old ``signature``) plus ``signature``.
    """
    complete = readings
    for name in S.READING_FIELDS:
        complete = complete.where(F.col(name).isNotNull())
    keyed = complete.drop("signature").join(
        bounded_broadcast(signing_keys(devices), max_broadcast_rows), "device_id", "inner")
    out_cols = [c for c in readings.columns if c != "signature"]
    return keyed.select(*out_cols, _expected_signature().alias("signature"))


def status_column() -> Column:
    """The verification status of a row with the signed fields and looked-up pads."""
    incomplete = F.lit(False)
    for name in S.SIGNED_FIELDS:
        incomplete = incomplete | F.col(name).isNull()
    return (
        F.when(incomplete, F.lit(S.STATUS_INCOMPLETE))
        .when(F.col("_ipad").isNull(), F.lit(S.STATUS_UNREGISTERED))
        .when(F.col("signature") != _expected_signature(), F.lit(S.STATUS_BAD_SIGNATURE))
        .otherwise(F.lit(S.STATUS_VERIFIED))
    )


def verify_readings(signed: DataFrame, devices: DataFrame,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Signed readings -> the same rows plus ``status``; no key material leaves this function."""
    keyed = _with_keys(signed, signing_keys(devices), max_broadcast_rows)
    return keyed.select(*signed.columns, status_column().alias("status"))


def verify_with_keys(signed: DataFrame, keys: DataFrame,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Like :func:`verify_readings` with a precomputed :func:`signing_keys` table."""
    keyed = _with_keys(signed, keys, max_broadcast_rows)
    return keyed.select(*signed.columns, status_column().alias("status"))
