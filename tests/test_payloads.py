"""The signed payload is ambiguous by construction; the audit finds such collisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fluxguard.operators.reports import ambiguous_payloads
from fluxguard.operators.verification import payload_text


def test_colliding_readings_share_a_payload_and_are_reported(spark):
    # Made-up verified readings: two different readings whose sorted texts concatenate
    # to the same payload, one repeated record, and one unrelated reading.
    rows = [
        ("device-001", "voltage", 230.5, dt.datetime(2024, 1, 1, 0, 0, 0), "verified"),
        ("device-001", "voltage", 30.5, dt.datetime(2024, 1, 1, 0, 0, 0, 20000), "verified"),
        ("device-001", "voltage", 30.5, dt.datetime(2024, 1, 1, 0, 0, 0, 20000), "verified"),
        ("device-001", "voltage", 100.0, dt.datetime(2024, 1, 1, 0, 0, 10, 120000), "verified"),
        ("device-001", "voltage", 230.5, dt.datetime(2024, 1, 1, 0, 0, 0), "bad_signature"),
    ]
    df = spark.createDataFrame(rows, "device_id string, metric_name string, metric_value double, "
                                     "src_timestamp timestamp, status string")
    with_payload = df.withColumn("payload", payload_text(
        F.col("device_id"), F.col("metric_name"), F.col("metric_value"), F.col("src_timestamp")))
    texts = [r.payload for r in with_payload.collect()]
    assert texts[0] == texts[1] == "2024-01-01 00:00:00.0230.5device-001voltage"
    got = [(r.payload, r.readings, r.records) for r in ambiguous_payloads(with_payload).collect()]
    assert got == [("2024-01-01 00:00:00.0230.5device-001voltage", 2, 3)]
