"""Limits and alerts on a small made-up registry with known bounds."""

from __future__ import annotations

import datetime as dt

import pytest

from fluxguard import schemas as S
from fluxguard.operators.thresholds import device_rules, raise_alerts, with_thresholds

# A registry made up for these tests; its numbers are chosen so that the bounds can be worked out by hand.
DEVICES = [
    ("pump-7", "PX", 10.0, 0.0, dt.datetime(2023, 12, 22, 18), bytearray(b"one")),
    ("pump-8", "PX", -5.0, 24.0, dt.datetime(2023, 12, 31), bytearray(b"two")),
    ("valve-1", "VL", 3.0, 7.0, dt.datetime(2020, 2, 29), bytearray(b"three")),
    ("crossed", "CR", 1.0, 1.0, dt.datetime(2024, 1, 1), bytearray(b"four")),
    ("undefined", "UN", 1.0, -1.0, dt.datetime(2024, 1, 1), bytearray(b"five")),
]
PARAMS = [
    ("PX", "pressure", "upper", 40.0, 0.1, 3.0, 0.2, "checked yearly"),
    ("PX", "pressure", "lower", 12.0, -0.2, 5.0, 0.1, None),
    ("VL", "flow", "lower", 6.5, 0.0, 0.0, 0.0, None),
    ("CR", "level", "lower", 9.0, 0.0, 0.0, 0.0, None),
    ("CR", "level", "upper", 4.0, 0.0, 0.0, 0.0, None),
    ("UN", "level", "lower", 2.0, 0.0, 3.0, 0.0, None),
    ("UN", "level", "upper", 2.0, 0.0, 3.0, 0.0, None),
    ("UN", "level", "middle", 2.0, 0.0, 3.0, 0.0, None),
]
DAY = dt.datetime(2024, 1, 1, 6, 30)


@pytest.fixture()
def dims(spark):
    return spark.createDataFrame(DEVICES, S.DEVICE), spark.createDataFrame(PARAMS, S.MODEL_PARAMS)


def _readings(spark, rows):
    data = [(0, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "kafka_partition int, kafka_offset bigint, device_id string, "
                                       "metric_name string, metric_value double, src_timestamp timestamp")


def test_known_bounds(spark, dims):
    got = {r.device_id: (r.lower, r.upper) for r in with_thresholds(_readings(spark, [
        ("pump-7", "pressure", 20.0, DAY), ("pump-8", "pressure", 20.0, DAY), ("valve-1", "flow", 20.0, DAY)]), *dims).collect()}
    # Ten days old and never used: 12 - 2 + 0 + 1 and 40 + 1 + 0 + 2.
    assert got["pump-7"] == pytest.approx((11.0, 43.0))
    # One day old, 24 hours of use: ln 25 = 3.2188758 and the root of 24 is 4.8989795.
    assert got["pump-8"] == pytest.approx((12 + 1 + 5 * 3.2188758 + 0.1, 40 - 0.5 + 3 * 4.8989795 + 0.2))
    assert got["valve-1"] == (6.5, None)


@pytest.mark.parametrize("row,expected", [
    (("pump-7", "pressure", 43.5, DAY), S.ALERT_UPPER),
    (("pump-7", "pressure", 10.5, DAY), S.ALERT_LOWER),
    (("pump-7", "pressure", 30.0, DAY), None),
    (("pump-8", "pressure", 43.5, DAY), None),
    (("stranger", "pressure", 1e9, DAY), None),
    (("pump-7", "flow", 1e9, DAY), None),
    (("valve-1", "flow", 6.4, DAY), S.ALERT_LOWER),
    (("valve-1", "flow", 6.5, DAY), None),
    (("crossed", "level", 6.0, DAY), S.ALERT_UPPER),
    (("pump-7", "pressure", float("nan"), DAY), None),
    (("pump-7", "pressure", None, DAY), None),
    (("pump-7", "pressure", 1e9, None), None),
    (("undefined", "level", -100.0, DAY), None),
])
def test_alert_cases(spark, dims, row, expected):
    alerts = raise_alerts(with_thresholds(_readings(spark, [row]), *dims)).collect()
    assert [a.alert_type for a in alerts] == ([expected] if expected else [])


def test_age_counts_calendar_days(spark, dims):
    times = [dt.datetime(2023, 12, 22), dt.datetime(2023, 12, 22, 23, 59, 59, 999999), dt.datetime(2023, 12, 23), dt.datetime(2023, 12, 20)]
    rows = [("pump-7", "pressure", 20.0, at) for at in times]
    got = [r.upper for r in with_thresholds(_readings(spark, rows), *dims).orderBy("kafka_offset").collect()]
    assert got == pytest.approx([41.0, 41.0, 41.2, 40.6])


def test_rules_fold_both_types_and_skip_unknown(spark, dims):
    rules = {(r.device_id, r.metric_name): r for r in device_rules(*dims).collect()}
    assert set(rules) == {("pump-7", "pressure"), ("pump-8", "pressure"), ("valve-1", "flow"), ("crossed", "level"), ("undefined", "level")}
    assert rules["valve-1", "flow"].upper is None
    assert "secret" not in device_rules(*dims).columns


def test_lookup_keeps_row_count(spark, small):
    from fluxguard.plans import queries as Q
    assert Q.readings_with_thresholds(spark, small).count() == Q.decode_readings(spark, small).count()
