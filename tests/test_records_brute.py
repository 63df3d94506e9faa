"""Row-by-row checks of decoding, verification, bounds, alerts and messages against
plain-Python statements of the same rules (tests/brute.py)."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

import brute
from fluxguard.plans import queries as Q


def _rows(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def _registry(path):
    return {r["device_id"]: r for r in _rows(path, "device_registry")}


def _rules(path):
    rules = {}
    for p in _rows(path, "model_params"):
        if p["threshold_type"] in ("lower", "upper"):
            rules.setdefault((p["model_id"], p["metric_name"]), {})[p["threshold_type"]] = (
                p["a0"], p["a1"], p["a2"], p["a3"])
    return rules


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_and_verify_match_brute(spark, request, which):
    path = request.getfixturevalue(which)
    raw = _rows(path, "raw_records")
    secrets = {d: bytes(r["secret"]) for d, r in _registry(path).items()}
    got = {(r.kafka_partition, r.kafka_offset): r for r in Q.verification_job(spark, path).collect()}
    assert len(got) == len(raw)
    for rec in raw:
        fields = brute.decode(rec["value"])
        row = got[(rec["kafka_partition"], rec["kafka_offset"])]
        spark_fields = (row.device_id, row.metric_name, row.metric_value, _naive(row.src_timestamp), row.signature)
        assert all(_same(a, b) for a, b in zip(fields, spark_fields)), (rec["value"], fields, spark_fields)
        assert row.raw == rec["value"]
        assert row.status == brute.status(fields, secrets), rec["value"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_bounds_and_alerts_match_brute(spark, request, which):
    path = request.getfixturevalue(which)
    raw = _rows(path, "raw_records")
    registry, rules = _registry(path), _rules(path)
    bounds = {(r.kafka_partition, r.kafka_offset): r for r in Q.readings_with_thresholds(spark, path).collect()}
    alerts = {(r.kafka_partition, r.kafka_offset): r for r in Q.alerting_job(spark, path).collect()}
    expected_alerts = 0
    for rec in raw:
        dev, metric, value, ts = brute.decode(rec["value"], signed=False)
        device = registry.get(dev)
        rule = rules.get((device["model_id"], metric), {}) if device else {}
        low, up = brute.bounds(device, rule.get("lower"), rule.get("upper"), ts)
        key = (rec["kafka_partition"], rec["kafka_offset"])
        row = bounds[key]
        assert _same(row.lower, low) and _same(row.upper, up), (rec["value"], low, up, row)
        kind = brute.alert_type(value, low, up)
        if kind is None:
            assert key not in alerts
        else:
            expected_alerts += 1
            assert alerts[key].alert_type == kind
            assert _same(alerts[key].thresholds.lower, low) and _same(alerts[key].thresholds.upper, up)
    assert len(alerts) == expected_alerts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_notification_messages_match_brute(spark, request, which):
    path = request.getfixturevalue(which)
    subs = {r["chat_id"] for r in _rows(path, "subscribers")}
    expected = {}
    for rec in _rows(path, "alert_records"):
        obj = brute.parse_object(rec["value"])
        if obj is None:
            continue
        th = obj.get("thresholds")
        kind = brute.string_field(obj, "alert_type")
        dev, metric = brute.string_field(obj, "device_id"), brute.string_field(obj, "metric_name")
        if not isinstance(th, dict) or dev is None or metric is None or kind not in (
                "BROKEN_UPPER_THRESHOLD", "BROKEN_LOWER_THRESHOLD"):
            continue
        text = brute.message(kind, dev, metric, brute.double_field(obj, "metric_value"),
                             brute.timestamp_field(obj, "src_timestamp"), brute.double_field(th, "lower"),
                             brute.double_field(th, "upper"))
        for chat in subs:
            expected[(rec["kafka_partition"], rec["kafka_offset"], chat)] = text
    got = {(r.kafka_partition, r.kafka_offset, r.chat_id): r.message for r in Q.notification_job(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_alerts_match_brute(spark, request, which):
    path = request.getfixturevalue(which)
    got = {(r.kafka_partition, r.kafka_offset): r for r in Q.decode_alerts(spark, path).collect()}
    rows = _rows(path, "alert_records")
    assert len(got) == len(rows)
    for rec in rows:
        row = got[(rec["kafka_partition"], rec["kafka_offset"])]
        obj = brute.parse_object(rec["value"])
        if obj is None:
            assert all(getattr(row, c) is None for c in ("device_id", "metric_name", "metric_value", "src_timestamp",
                                                         "thresholds", "alert_type"))
            assert row.valid is False
            continue
        th = obj.get("thresholds")
        want_th = (brute.double_field(th, "lower"), brute.double_field(th, "upper")) if isinstance(th, dict) else None
        have_th = None if row.thresholds is None else (row.thresholds.lower, row.thresholds.upper)
        assert (have_th is None) == (want_th is None) and (
            have_th is None or all(_same(a, b) for a, b in zip(have_th, want_th))), rec["value"]
        kind = brute.string_field(obj, "alert_type")
        assert row.alert_type == kind
        dev, metric = brute.string_field(obj, "device_id"), brute.string_field(obj, "metric_name")
        assert (row.device_id, row.metric_name) == (dev, metric)
        assert _same(row.metric_value, brute.double_field(obj, "metric_value"))
        assert _naive(row.src_timestamp) == brute.timestamp_field(obj, "src_timestamp")
        assert row.valid == (dev is not None and metric is not None and want_th is not None
                             and kind in ("BROKEN_UPPER_THRESHOLD", "BROKEN_LOWER_THRESHOLD"))
