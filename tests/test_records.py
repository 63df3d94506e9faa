"""Decoding of made-up malformed records and the encode/decode round trip."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fluxguard.operators import records as R
from fluxguard.plans import queries as Q

# Made-up topic values covering malformed and borderline JSON.
CASES = [
    ("nope", (None, None, None, None, None)),
    ("", (None, None, None, None, None)),
    (None, (None, None, None, None, None)),
    ("{}", (None, None, None, None, None)),
    ('{"device_id":"a"}{"device_id":"b"}', (None, None, None, None, None)),
    ('{"device_id":"a"} junk }', (None, None, None, None, None)),
    ('{"device_id":"a"},{"device_id":"b"}', (None, None, None, None, None)),
    ('{"device_id":"a"}],[{"device_id":"b"}', (None, None, None, None, None)),
    ('{"device_id":"a"},{"_end":"1"}],[{"device_id":"b"}', (None, None, None, None, None)),
    ('{"device_id":"a","metric_name":', (None, None, None, None, None)),
    ('[{"device_id":"a"}]', (None, None, None, None, None)),
    ('{"Device_Id":"a"}', (None, None, None, None, None)),
    ('{"device_id":7,"metric_value":5,"x":1}', ("7", None, 5.0, None, None)),
    ('{"device_id":"a","metric_value":"abc","metric_name":"m"}', ("a", "m", None, None, None)),
    ('{"metric_value":"1.5","device_id":"a"}', ("a", None, None, None, None)),
    ('{"metric_value":"+INF","device_id":"a"}', ("a", None, None, None, None)),
    ('{"metric_value":NaN,"device_id":"a"}', (None, None, None, None, None)),
    ("{'device_id':'a'}", (None, None, None, None, None)),
    ('{"device_id":true,"metric_name":{"a":1},"signature":[1]}', (None, None, None, None, None)),
    ('{"src_timestamp":"2024-01-01T03:00:00.123456789+03:00"}',
     (None, None, None, dt.datetime(2024, 1, 1, 0, 0, 0, 123456), None)),
    ('{"src_timestamp":1704067200}', (None, None, None, dt.datetime(2024, 1, 1), None)),
    ('{"src_timestamp":"bad","device_id":"a"}', ("a", None, None, None, None)),
    ('{"src_timestamp":"2025-13-01T00:00:00Z"}', (None, None, None, None, None)),
    ('{"src_timestamp":"2025-06-01"}', (None, None, None, None, None)),
    ('{"src_timestamp":"2025-06-01T00:00:00"}', (None, None, None, None, None)),
    ('{"src_timestamp":"1704067200"}', (None, None, None, None, None)),
    ('{"metric_value":-0.0}', (None, None, -0.0, None, None)),
    ('{"metric_value":1e400}', (None, None, float("inf"), None, None)),
    ('{"src_timestamp":99999999999999999999,"device_id":"a"}', ("a", None, None, None, None)),
    ('{"src_timestamp":1e300,"device_id":"a"}', ("a", None, None, None, None)),
    ('{"src_timestamp":-1,"device_id":"a"}', ("a", None, None, dt.datetime(1969, 12, 31, 23, 59, 59), None)),
    ('{"device_id":"a"} trailing', (None, None, None, None, None)),
    ('{"device_id":"a"} {"device_id":"b"', (None, None, None, None, None)),
    (' \n{"device_id":"a"}\t ', ("a", None, None, None, None)),
    ('{"src_timestamp":1704067200.25}', (None, None, None, dt.datetime(2024, 1, 1, 0, 0, 0, 250000), None)),
]


def _records(spark, values):
    rows = [("sensors-raw", 0, i, dt.datetime(2025, 6, 1), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                                       "key string, value string")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))
    return a == b


def test_malformed_records_decode_to_nulls(spark):
    got = R.decode_signed_readings(_records(spark, [v for v, _ in CASES])).orderBy("kafka_offset").collect()
    assert len(got) == len(CASES)
    for row, (value, want) in zip(got, CASES):
        fields = (row.device_id, row.metric_name, row.metric_value, row.src_timestamp, row.signature)
        assert all(_same(a, b) for a, b in zip(fields, want)), (value, fields)
        assert row.raw == value


def test_decode_readings_equals_signed_prefix(spark, small):
    signed = Q.decode_signed_readings(spark, small).drop("signature", "raw")
    plain = Q.decode_readings(spark, small)
    assert plain.exceptAll(signed).count() == 0 and signed.exceptAll(plain).count() == 0


def test_encode_then_decode_is_lossless(spark, odd):
    signed = R.decode_signed_readings(Q.Tables(spark, odd).raw_records, keep_raw=False)
    encoded = R.encode_records(signed).withColumns({"topic": F.lit("t"), "kafka_ts": F.current_timestamp()})
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    back = R.decode_signed_readings(encoded, keep_raw=False)
    a = signed.withColumn("metric_value", F.col("metric_value").cast("string"))
    b = back.withColumn("metric_value", F.col("metric_value").cast("string"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_all_null_row_encodes_to_empty_object(spark):
    df = spark.createDataFrame([(0, 1, None, None, None, None, None)],
                               "kafka_partition int, kafka_offset bigint, device_id string, metric_name string, "
                               "metric_value double, src_timestamp timestamp, signature string")
    assert R.encode_records(df).first().value == "{}"


def test_encoded_alerts_decode_back_valid(spark, small):
    alerts = Q.alerting_job(spark, small)
    encoded = R.encode_alerts(alerts).withColumns({"topic": F.lit("alerts"), "kafka_ts": F.current_timestamp()})
    back = R.decode_alerts(encoded)
    assert back.where(~F.col("valid")).count() == 0
    cols = ["kafka_partition", "kafka_offset", "device_id", "metric_name", "metric_value", "src_timestamp",
            "thresholds", "alert_type"]
    assert back.select(*cols).exceptAll(alerts.select(*cols)).count() == 0
    assert alerts.count() == back.count()


def test_nested_negative_zero_leaves_the_outer_value_alone(spark):
    rows = [(0, 0, '{"x":{"metric_value":-0.0},"metric_value":0.0}'), (0, 1, '{"x":{"metric_value":0.0},"metric_value":-0.0}')]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")
    got = {r.kafka_offset: math.copysign(1, r.metric_value) for r in R.decode_readings(df).collect()}
    assert got == {0: 1.0, 1: -1.0}


def test_filters_do_not_parse_again(spark):
    decoded = R.decode_readings(_records(spark, ['{"device_id":"a"}']))
    plan = decoded.where("device_id is not null and metric_name is not null and src_timestamp is not null")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
