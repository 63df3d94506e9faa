"""Registry maintenance against plain-Python sequential application, plus laws."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fluxguard.operators import registry as REG
from fluxguard.plans import queries as Q

FIELDS = ["device_id", "model_id", "environment_temp", "usage_hours", "install_date", "secret"]


def _rows(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def _chat(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


def _apply_devices(registry, requests):
    state = {r["device_id"]: dict(r) for r in registry}
    for q in sorted(requests, key=lambda q: (q["requested_at"], q["request_id"])):
        if q["action"] == "register":
            if all(q[f] is not None for f in FIELDS) and q["device_id"] not in state:
                state[q["device_id"]] = {f: q[f] for f in FIELDS}
        elif q["action"] == "reset_secret":
            if q["device_id"] is not None and q["secret"] is not None and q["device_id"] in state:
                state[q["device_id"]]["secret"] = q["secret"]
    return state


def _apply_subscriptions(subscribers, requests):
    state = {r["chat_id"]: r["username"] for r in subscribers}
    for q in sorted(requests, key=lambda q: (q["requested_at"], q["request_id"])):
        chat = _chat(q["chat_id"])
        if chat is None:
            continue
        if q["action"] == "subscribe" and q["username"] is not None and chat not in state:
            state[chat] = q["username"]
        elif q["action"] == "unsubscribe":
            state.pop(chat, None)
    return state


def _naive(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v


@pytest.mark.parametrize("which", ["small", "odd", "sf0.1"])
def test_apply_device_requests_matches_sequential(spark, request, data_root, which):
    path = f"{data_root}/sf0.1" if which == "sf0.1" else request.getfixturevalue(which)
    want = _apply_devices(_rows(path, "device_registry"), _rows(path, "device_requests"))
    got = {r.device_id: r for r in Q.apply_device_requests(spark, path).collect()}
    assert set(got) == set(want)
    for d, row in got.items():
        assert [_naive(getattr(row, f)) if f != "secret" else bytes(row.secret) for f in FIELDS] == \
            [_naive(want[d][f]) if f != "secret" else bytes(want[d][f]) for f in FIELDS]


def test_register_reasons(spark, small):
    t = Q.Tables(spark, small)
    table, rejected = REG.register_devices(t.device_registry, t.device_requests)
    assert table.groupBy("device_id").count().where("count > 1").count() == 0
    reasons = {r.reason for r in rejected.collect()}
    assert reasons <= {"invalid", "exists", "duplicate"}


def test_rotation_keeps_devices(spark, small):
    t = Q.Tables(spark, small)
    table, rejected = REG.rotate_secrets(t.device_registry, t.device_requests)
    assert table.count() == t.device_registry.count()
    assert table.select(*FIELDS[:-1]).exceptAll(t.device_registry.select(*FIELDS[:-1])).count() == 0
    assert {r.reason for r in rejected.collect()} <= {"invalid", "not_found"}


def test_sealed_secrets_round_trip(spark, small):
    key, other = b"k" * 32, b"o" * 32  # made-up master keys
    t = Q.Tables(spark, small)
    sealed = REG.seal_secrets(t.device_registry, key)
    assert "secret" not in sealed.columns
    opened = REG.load_sealed_registry(sealed, key)
    pairs = opened.join(t.device_registry.select("device_id", F.col("secret").alias("plain")), "device_id")
    assert pairs.where(F.col("secret") != F.col("plain")).count() == 0
    assert REG.unseal_secrets(sealed, other).where(F.col("secret").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        REG.load_sealed_registry(sealed, other)
    again = REG.seal_secrets(t.device_registry, key).select("device_id", F.col("sealed_secret").alias("s2"))
    assert sealed.join(again, "device_id").where(F.col("sealed_secret") == F.col("s2")).count() == 0


def test_verification_with_sealed_secrets(spark, small, monkeypatch):
    key, other = b"k" * 32, b"o" * 32  # made-up master keys
    status = lambda df: {(r.kafka_partition, r.kafka_offset): r.status for r in df.collect()}
    found = status(Q.sealed_registry_verification(spark, small, key))
    assert "verified" in {s.lower() for s in found.values()}
    assert found == status(Q.verify_readings(spark, small))
    seal = Q._sealed_registry
    monkeypatch.setattr(Q, "_sealed_registry", lambda spark, devices, key: seal(spark, devices, other))
    with pytest.raises(ValueError):
        Q.sealed_registry_verification(spark, small, key)


def test_master_key_stays_out_of_plans(spark, small):
    key = b"master-key-for-tests-0123456789a"  # made up for the test
    sealed = REG.seal_secrets(Q.Tables(spark, small).device_registry, key)
    plan = sealed._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex() not in plan.lower()


def test_generic_constraints_flag_rows(spark):
    from fluxguard.operators.constraints import check_constraints
    df = spark.createDataFrame([(1, "a", "lower"), (1, "b", "mid"), (None, None, None), (2, "c", "upper")],
                               "k int, v string, t string")
    got = {r.v: list(r.violations) for r in check_constraints(df, ["k", "v"], ["k"], {"t": ("lower", "upper")})
           .collect()}
    assert got == {"a": ["duplicate_key"], "b": ["bad_t", "duplicate_key"], None: ["null_k", "null_v"], "c": []}


def test_param_row_check_agrees_with_change_check(spark, small):
    from fluxguard.operators.constraints import param_row_violations
    changes = Q.Tables(spark, small).param_changes
    a = {r.change_id: list(r.violations) for r in param_row_violations(changes).collect()}
    b = {r.change_id: list(r.violations) for r in REG.param_violations(changes).collect()}
    assert a == b
