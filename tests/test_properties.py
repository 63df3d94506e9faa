"""Properties: random records decode as the plain-Python rules say; re-signing
verifies; outputs carry no key material; verified plus dead letters is the input."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from fluxguard.operators import records as R
from fluxguard.operators.verification import sign_readings, verify_readings
from fluxguard.plans import queries as Q

# Made-up field values: strings, numbers, specials, nested values and time texts.
field_values = st.one_of(
    st.none(), st.booleans(), st.integers(-10**12, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "+INF", "1.5", "", " x ", "dev-ü", "a\"b"]),
    st.sampled_from(["2025-06-01T03:01:36.040000+03:00", "2025-06-01T00:00:00Z", "2025-06-01T00:00:00.5-05:30",
                     "2025-06-01", "2025-06-01T00:00:00", "2025-13-01T00:00:00Z", "yesterday", "1704067200"]),
    st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2),
)
names = st.sampled_from(["device_id", "metric_name", "metric_value", "src_timestamp", "signature", "Device_Id", "x"])
objects = st.dictionaries(names, field_values, max_size=6)
values = st.one_of(objects.map(json.dumps), st.sampled_from(["nope", "", "[1]", "null", "{", "{} x"]), st.none())


def _records(spark, vals):
    rows = [("t", 0, i, dt.datetime(2025, 6, 1), None, v) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                                       "key string, value string")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(values, min_size=50, max_size=120))
def test_random_records_decode_like_the_rules(spark, vals):
    decoded = R.decode_signed_readings(_records(spark, vals)).withColumn("ts_us", F.unix_micros("src_timestamp"))
    got = decoded.orderBy("kafka_offset").drop("src_timestamp").collect()
    epoch = dt.datetime(1970, 1, 1)
    for row, v in zip(got, vals):
        want = list(brute.decode(v))
        # Instants are compared as microseconds since the epoch (exact, any year).
        want[3] = None if want[3] is None else (want[3] - epoch) // dt.timedelta(microseconds=1)
        have = (row.device_id, row.metric_name, row.metric_value, row.ts_us, row.signature)
        # Python prints floats its own way; a number given for a string field is compared as a number.
        for a, b in zip(have, want):
            if isinstance(b, str) and isinstance(a, str) and a != b:
                assert float(a) == float(b), (v, have, want)
            else:
                assert _same(a, b), (v, have, want)


def test_resigned_readings_verify(spark, small):
    t = Q.Tables(spark, small)
    decoded = R.decode_signed_readings(t.raw_records, keep_raw=False)
    resigned = sign_readings(decoded, t.device_registry)
    statuses = {r.status for r in verify_readings(resigned, t.device_registry).select("status").distinct().collect()}
    assert statuses == {"verified"}


def test_outputs_hold_no_key_material(spark, small):
    secrets = [bytes(r.secret) for r in Q.Tables(spark, small).device_registry.collect() if r.secret]
    for name in ("verification_job", "alerting_job", "device_rules", "list_devices", "sign_readings",
                 "dead_letter_report", "device_health"):
        df = getattr(Q, name)(spark, small)
        assert not any(c in ("secret", "_ipad", "_opad") for c in df.columns), name
        binary = [f.name for f in df.schema.fields if f.dataType.simpleString() == "binary"]
        assert not binary, name
    text = "\n".join(r.value for r in Q.encode_records(spark, small).collect() if r.value)
    assert not any(s.decode("utf-8", "ignore") in text for s in secrets if len(s) > 8)


def test_verified_plus_dead_letters_is_the_input(spark, small):
    out = Q.verification_job(spark, small)
    raw = Q.Tables(spark, small).raw_records
    assert out.count() == raw.count()
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == raw.count()
    assert out.where(F.col("status") == "verified").count() + out.where(F.col("status") != "verified").count() \
        == raw.count()
