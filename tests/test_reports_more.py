"""More reports against pandas computations over the (separately checked) decoded rows."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from fluxguard.plans import queries as Q

KEY = ["kafka_partition", "kafka_offset"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def frames(spark, tables):
    t = Q.Tables(spark, tables)
    raw = t.raw_records.select(*KEY, "kafka_ts").toPandas()
    checked = Q.verification_job(spark, tables).toPandas().merge(raw, on=KEY)
    registry = t.device_registry.toPandas()
    return {"checked": checked, "registry": registry, "params": t.model_params.toPandas(),
            "stored": t.stored_series.toPandas(), "alerts": Q.alerting_job(spark, tables).toPandas()}


def _nan_eq(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_check_series_constraints(spark, tables, frames):
    rows = Q.decode_readings(spark, tables).collect()  # rows keep null and NaN apart
    stored = frames["stored"]
    keys = ["device_id", "metric_name", "src_timestamp"]
    counts = {}
    for r in rows:
        k = (r.device_id, r.metric_name, r.src_timestamp)
        if None not in k:
            counts[k] = counts.get(k, 0) + 1
    stored_keys = {(d, m, pd.Timestamp(t).to_pydatetime()) for d, m, t in stored[keys].itertuples(index=False)}
    got = {(r.kafka_partition, r.kafka_offset): list(r.violations) for r in
           Q.check_series_constraints(spark, tables).collect()}
    for r in rows:
        codes = [f"null_{c}" for c in ("device_id", "metric_name", "metric_value", "src_timestamp")
                 if getattr(r, c) is None]
        k = (r.device_id, r.metric_name, r.src_timestamp)
        if None not in k and (counts[k] > 1 or k in stored_keys):
            codes.append("duplicate_key")
        assert got[(r.kafka_partition, r.kafka_offset)] == sorted(codes)


def test_dead_letter_report(spark, tables, frames):
    c = frames["checked"]
    dead = c[c.status != "verified"].copy()
    dead["device_id"] = dead["device_id"].fillna("\u0000null")
    want = {(d if d != "\u0000null" else None, s): (len(g), g.kafka_ts.min(), g.kafka_ts.max())
            for (d, s), g in dead.groupby(["device_id", "status"])}
    got = {(r.device_id, r.status): (r.records, pd.Timestamp(r.first_seen), pd.Timestamp(r.last_seen))
           for r in Q.dead_letter_report(spark, tables).collect()}
    assert got == want


def test_unregistered_senders(spark, tables, frames):
    c = frames["checked"].dropna(subset=["device_id"])
    reg = set(frames["registry"].device_id)
    folded = {}
    for d in sorted(reg):
        folded.setdefault(d.strip().lower(), d)
    want = {}
    for d, g in c[~c.device_id.isin(reg)].groupby("device_id"):
        want[d] = (len(g), g.kafka_ts.min(), g.kafka_ts.max(), folded.get(d.strip().lower()))
    got = {r.device_id: (r.records, pd.Timestamp(r.first_seen), pd.Timestamp(r.last_seen), r.near_match)
           for r in Q.unregistered_senders(spark, tables).collect()}
    assert got == want


def test_silent_devices_and_health(spark, tables, frames):
    c, reg, stored = frames["checked"], frames["registry"], frames["stored"]
    heard = set(c[c.status == "verified"].device_id)
    last = stored.groupby("device_id").src_timestamp.max()
    want = {d: (m, last.get(d)) for d, m in zip(reg.device_id, reg.model_id) if d not in heard}
    got = {r.device_id: (r.model_id, None if r.last_stored is None else pd.Timestamp(r.last_stored))
           for r in Q.silent_devices(spark, tables).collect()}
    assert got == {d: (m, None if v is None or pd.isna(v) else pd.Timestamp(v)) for d, (m, v) in want.items()}
    va = Q.verified_alerts(spark, tables).toPandas()
    health = {r.device_id: r for r in Q.device_health(spark, tables).collect()}
    assert set(health) == set(reg.device_id)
    for d in reg.device_id:
        mine = c[c.device_id == d]
        ver = mine[mine.status == "verified"]
        r = health[d]
        assert r.verified == len(ver)
        assert r.rejected == int(mine.status.isin(["incomplete", "bad_signature"]).sum())
        assert r.alerts == int((va.device_id == d).sum())
        assert (r.last_verified is None and ver.empty) or pd.Timestamp(r.last_verified) == ver.src_timestamp.max()


def test_alert_dashboards(spark, tables, frames):
    a = frames["alerts"]
    a = a.assign(day=a.src_timestamp.dt.date)
    want = a.groupby(["device_id", "metric_name", "day", "alert_type"]).size().to_dict()
    got = {(r.device_id, r.metric_name, r.day, r.alert_type): r.alerts
           for r in Q.alert_counts_daily(spark, tables).collect()}
    assert got == want
    margins = {(r.kafka_partition, r.kafka_offset): r for r in Q.breach_margins(spark, tables).collect()}
    for r in a.itertuples():
        up = r.alert_type == "BROKEN_UPPER_THRESHOLD"
        bound = r.thresholds["upper"] if up else r.thresholds["lower"]
        margin = r.metric_value - bound if up else bound - r.metric_value
        m = margins[(r.kafka_partition, r.kafka_offset)]
        assert m.margin == pytest.approx(margin) and m.margin > 0
        assert (m.relative_margin is None) if bound == 0 else m.relative_margin == pytest.approx(margin / abs(bound))


def test_sign_readings_match_verified_signatures(spark, tables, frames):
    c = frames["checked"]
    signed = {(r.kafka_partition, r.kafka_offset): r.signature for r in Q.sign_readings(spark, tables).collect()}
    for r in c[c.status == "verified"].itertuples():
        assert signed[(r.kafka_partition, r.kafka_offset)] == r.signature
    for r in c[c.status == "bad_signature"].itertuples():
        assert signed[(r.kafka_partition, r.kafka_offset)] != r.signature


def test_rule_coverage_and_rates(spark, tables, frames):
    dec = Q.decode_readings(spark, tables).toPandas().dropna(subset=["metric_name"])
    reg, params = frames["registry"], frames["params"]
    joined = dec.merge(reg[["device_id", "model_id"]], on="device_id")
    kinds = params[params.threshold_type.isin(["lower", "upper"])].groupby(["model_id", "metric_name"])[
        "threshold_type"].agg(set)
    want = {}
    for (m, n), g in joined.groupby(["model_id", "metric_name"]):
        k = kinds.get((m, n), set())
        want[(m, n)] = (len(g), "lower" in k, "upper" in k)
    got = {(r.model_id, r.metric_name): (r.readings, r.has_lower, r.has_upper)
           for r in Q.rule_coverage(spark, tables).collect()}
    assert got == want
    rates = Q.alert_rate_by_model(spark, tables).collect()
    alerts = frames["alerts"].merge(reg[["device_id", "model_id"]], on="device_id")
    for r in rates:
        mine = alerts[(alerts.model_id == r.model_id) & (alerts.metric_name == r.metric_name)]
        assert r.upper_alerts == int((mine.alert_type == "BROKEN_UPPER_THRESHOLD").sum())
        assert r.lower_alerts == int((mine.alert_type == "BROKEN_LOWER_THRESHOLD").sum())
        assert r.alert_rate == pytest.approx((r.upper_alerts + r.lower_alerts) / r.readings)


def test_notification_volume(spark, tables):
    t = Q.Tables(spark, tables)
    outbox = Q.notification_job(spark, tables).toPandas().merge(
        t.alert_records.select(*KEY, "kafka_ts").toPandas(), on=KEY)
    outbox["day"] = outbox.kafka_ts.dt.date
    want = outbox.groupby(["chat_id", "day"]).size().to_dict()
    got = {(r.chat_id, r.day): r.messages for r in Q.notification_volume(spark, tables).collect()}
    assert got == want


def test_reverify_and_replay(spark, tables, frames):
    rev = Q.reverify_after_rotation(spark, tables).toPandas()
    before = frames["checked"][KEY + ["status"]]
    merged = rev.merge(before, on=KEY)
    assert (merged.status_before == merged.status).all()
    assert (merged.changed == (merged.status_before != merged.status_after)).all()
    replay = Q.replay_dead_letters(spark, tables).toPandas()
    unreg = before[before.status == "unregistered"]
    assert sorted(map(tuple, replay[KEY].values.tolist())) == sorted(map(tuple, unreg[KEY].values.tolist()))
    assert set(replay.status) <= {"unregistered", "bad_signature", "verified", "incomplete"}


def test_verification_rate_hourly(spark, tables, frames):
    c = frames["checked"].assign(hour=frames["checked"].kafka_ts.dt.floor("h"))
    got = {pd.Timestamp(r.hour): (r.records, r.verified, r.incomplete, r.unregistered, r.bad_signature)
           for r in Q.verification_rate_hourly(spark, tables).collect()}
    want = {h: (len(g), int((g.status == "verified").sum()), int((g.status == "incomplete").sum()),
                int((g.status == "unregistered").sum()), int((g.status == "bad_signature").sum()))
            for h, g in c.groupby("hour")}
    assert got == want


def test_metric_name_variants(spark, tables, frames):
    rows = Q.decode_readings(spark, tables).collect()
    models = dict(zip(frames["registry"].device_id, frames["registry"].model_id))
    p = frames["params"]
    rules = {}
    for m, n in set(zip(p[p.threshold_type.isin(["lower", "upper"])].model_id,
                        p[p.threshold_type.isin(["lower", "upper"])].metric_name)):
        rules.setdefault(m, set()).add(n)
    counts = {}
    for r in rows:
        if r.metric_name is None or r.device_id not in models:
            continue
        k = (models[r.device_id], r.metric_name)
        counts[k] = counts.get(k, 0) + 1
    want = {}
    for (m, n), c in counts.items():
        names = rules.get(m, set())
        if n in names:
            continue
        match = sorted(x for x in names if x.strip().lower() == n.strip().lower())
        if match:
            want[(m, n)] = (c, match[0])
    got = {(r.model_id, r.metric_name): (r.readings, r.rule_metric) for r in
           Q.metric_name_variants(spark, tables).collect()}
    assert got == want


def test_rejected_series_summary(spark, tables):
    rows = Q.decode_readings(spark, tables).collect()
    want = {}
    for r in rows:
        nulls = [f"null_{c}" for c in ("device_id", "metric_name", "metric_value", "src_timestamp")
                 if getattr(r, c) is None]
        if nulls:
            want[",".join(nulls)] = want.get(",".join(nulls), 0) + 1
    assert {r.reason: r.readings for r in Q.rejected_series_summary(spark, tables).collect()} == want
