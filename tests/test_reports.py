"""Reports against plain pandas computations over the same decoded rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from fluxguard.operators.ewma import _local_scan
from fluxguard.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _pd(df):
    return df.toPandas()


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_alert_episodes_match_sequential_grouping(spark, tables):
    alerts = _pd(Q.alerting_job(spark, tables)).dropna(subset=["src_timestamp"])
    want = {}
    for (d, m), g in alerts.sort_values("src_timestamp").groupby(["device_id", "metric_name"]):
        start, prev, n, up = None, None, 0, 0
        for ts, kind in zip(g["src_timestamp"], g["alert_type"]):
            if prev is None or (ts - prev).total_seconds() > 600:
                if start is not None:
                    want[(d, m, start)] = (prev, n, up)
                start, n, up = ts, 0, 0
            n += 1
            up += kind == "BROKEN_UPPER_THRESHOLD"
            prev = ts
        want[(d, m, start)] = (prev, n, up)
    got = {(r.device_id, r.metric_name, pd.Timestamp(r.episode_start)): (pd.Timestamp(r.episode_end), r.alerts,
                                                                        r.upper_alerts)
           for r in Q.alert_episodes(spark, tables).collect()}
    assert got == want


def test_ewma_matches_sequential_recurrence(spark, tables):
    series = _pd(Q.Tables(spark, tables).stored_series)
    want = {}
    for (d, m), g in series.sort_values("src_timestamp").groupby(["device_id", "metric_name"]):
        s = None
        for ts, x in zip(g["src_timestamp"], g["metric_value"]):
            dev = None if s is None else x - s
            s = x if s is None else 0.2 * x + 0.8 * s
            want[(d, m, ts)] = (s, dev)
    got = _pd(Q.ewma_baseline(spark, tables))
    assert len(got) == len(want)
    for r in got.itertuples():
        s, dev = want[(r.device_id, r.metric_name, r.src_timestamp)]
        assert _close(r.ewma, s, 1e-9), (r, s)
        assert _close(None if pd.isna(r.deviation) and not (dev is not None and math.isnan(dev)) else r.deviation,
                      dev, 1e-9) or (dev is not None and math.isnan(dev) and math.isnan(r.deviation))


@pytest.mark.parametrize("cuts", [[], [1, 2, 900], list(range(0, 2000, 7))])
def test_local_baseline_does_not_depend_on_batches(cuts):
    x = np.random.default_rng(1).normal(size=2000)
    x[[700, 1500]] = math.nan, math.inf
    chunk = np.repeat([0, 1, 2, 3], [500, 900, 1, 599])
    rows = pd.DataFrame({"device_id": "d", "metric_name": "m", "_chunk": chunk, "metric_value": x})
    got = pd.concat(_local_scan(0.2)(iter([rows[a:b] for a, b in zip([0, *cuts], [*cuts, 2000], strict=True)])))
    s, place, want = 0.0, 0, []
    for i in range(2000):
        s, place = (0.2 * x[i], 0) if not i or chunk[i] != chunk[i - 1] else (0.2 * x[i] + 0.8 * s, place + 1)
        want.append((place, s))
    np.testing.assert_allclose(got[["_pos", "_local"]].to_numpy(dtype=float), want, rtol=1e-9, atol=1e-12)


def test_arrival_lag_lower_median(spark, tables):
    dec = _pd(Q.decode_readings(spark, tables).join(Q.Tables(spark, tables).raw_records.select(
        "kafka_partition", "kafka_offset", "kafka_ts"), ["kafka_partition", "kafka_offset"]))
    dec = dec.dropna(subset=["device_id", "src_timestamp"])
    dec["lag"] = (dec["kafka_ts"] - dec["src_timestamp"]).dt.total_seconds()
    got = {r.device_id: r for r in Q.arrival_lag_report(spark, tables).collect()}
    assert set(got) == set(dec["device_id"])
    for d, g in dec.groupby("device_id"):
        lags = np.sort(g["lag"].to_numpy())
        r = got[d]
        assert r.readings == len(lags)
        assert r.late_readings == int((lags > 3600).sum()) and r.future_readings == int((lags < 0).sum())
        assert _close(r.median_lag, lags[math.ceil(len(lags) / 2) - 1]) and _close(r.max_lag, lags[-1])


def test_heavy_hitters_and_approximations(spark, tables):
    dec = _pd(Q.decode_readings(spark, tables)).dropna(subset=["device_id"])
    share = dec["device_id"].value_counts() / len(dec)
    got = {r.device_id: r.approx_share for r in Q.heavy_hitter_devices(spark, tables).collect()}
    assert set(share[share >= 0.05].index) <= set(got) <= set(share[share >= 0.04].index)
    assert all(abs(got[d] - share[d]) <= 0.005 for d in got)
    series = _pd(Q.Tables(spark, tables).stored_series)
    for r in Q.approx_value_quantiles(spark, tables).collect():
        vals = np.sort(series.loc[series.metric_name == r.metric_name, "metric_value"].dropna().to_numpy())
        vals = vals[~np.isnan(vals)]
        assert r.readings == len(vals)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = np.nonzero(vals == est)[0] + 1
            slack = max(0.01 * len(vals), 1)
            assert any(abs(k - q * len(vals)) <= slack for k in ranks)


def test_distinct_devices_within_tolerance(spark, tables):
    dec = _pd(Q.decode_readings(spark, tables).join(Q.Tables(spark, tables).raw_records.select(
        "kafka_partition", "kafka_offset", "kafka_ts"), ["kafka_partition", "kafka_offset"])).dropna(
        subset=["device_id"])
    exact = dec.groupby(dec["kafka_ts"].dt.floor("h"))["device_id"].nunique()
    got = {pd.Timestamp(r.hour): r.approx_devices for r in Q.approx_distinct_devices_hourly(spark, tables).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[h] - exact[h]) <= 0.1 * exact[h] for h in got)


def test_top_alerting_devices_order(spark, tables):
    alerts = _pd(Q.alerting_job(spark, tables))
    counts = alerts.groupby("device_id").size().reset_index(name="n")
    counts["key"] = counts["device_id"].map(lambda s: s.encode("utf-8"))
    top = counts.sort_values(["n", "key"], ascending=[False, True]).head(20)
    got = [(r.rank, r.device_id, r.alerts) for r in Q.top_alerting_devices(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, d, n) for i, (d, n) in enumerate(zip(top["device_id"], top["n"]))]


def test_series_job_laws(spark, tables):
    stored = Q.Tables(spark, tables).stored_series
    table = Q.series_job(spark, tables)
    assert table.groupBy("device_id", "metric_name", "src_timestamp").count().where("count > 1").count() == 0
    assert stored.exceptAll(table).count() == 0
    assert table.count() == Q.series_backfill_from_archive(spark, tables).count()


def test_verified_alerts_are_alerts_of_verified_records(spark, tables):
    verified = Q.verify_readings(spark, tables).where("status = 'verified'").select("kafka_partition", "kafka_offset")
    alerts = Q.alerting_job(spark, tables)
    expected = alerts.join(verified, ["kafka_partition", "kafka_offset"], "left_semi")
    got = Q.verified_alerts(spark, tables)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_verified_series_and_backfill_laws(spark, tables):
    from fluxguard.operators import series as SE
    t = Q.Tables(spark, tables)
    verified = Q.verification_job(spark, tables).where("status = 'verified'")
    expected = SE.merge_batch(verified.select("device_id", "metric_name", "metric_value", "src_timestamp"),
                              t.stored_series)
    got = Q.verified_series(spark, tables)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    series, backfill = Q.series_job(spark, tables), Q.series_backfill_from_archive(spark, tables)
    assert series.exceptAll(backfill).count() == 0 and backfill.exceptAll(series).count() == 0
