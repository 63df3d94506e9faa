"""Level shifts, model-wide episodes and payload fields against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import statistics

import brute
import pytest
from fluxguard.operators.fleet import model_wide_episodes
from fluxguard.operators.records import payload_fields
from fluxguard.plans.queries import Tables

START = dt.datetime(2025, 6, 1)
READING = "device_id string, metric_name string, metric_value double, src_timestamp timestamp"


def drift_of(readings):
    """(readings, peaks, starts of rises and falls) of one series, value by value."""
    values = [(t, x) for t, x in sorted(readings) if math.isfinite(x)]
    mean, spread = statistics.fmean(x for _, x in values), statistics.pstdev(x for _, x in values)
    peaks, runs = [0.0, 0.0], [[], []]
    for side, sign in enumerate((1, -1)):
        total, start = 0.0, None
        for t, x in values:
            total = max(0.0, total + (sign * (x - mean) / spread if spread else 0.0) - 0.5)
            start = (start or t) if total > 0 else None
            peaks[side] = max(peaks[side], total)
            if total > 5 and start not in runs[side]:
                runs[side].append(start)
    return len(values), *peaks, *runs


def check_drift(df, series):
    got = {(r.device_id, r.metric_name): tuple(r)[2:] for r in df.collect()}
    want = {k: drift_of(v) for k, v in series.items() if any(math.isfinite(x) for _, x in v)}
    assert got.keys() == want.keys()
    for k, (n, up, down, rises, falls) in want.items():
        assert got[k][0] == n and got[k][1:3] == pytest.approx((up, down), abs=2e-6) and got[k][3:] == (rises, falls), k
    return want


def peers_of(episodes, models, reach=dt.timedelta(seconds=600)):
    return {(d, m, s): len({d2 for d2, m2, s2, e2 in episodes if d2 != d and m2 == m and models[d2] == models[d] and s2 <= e + reach and e2 >= s - reach})
            for d, m, s, e in episodes}


def test_peers_of_made_up_episodes(spark):
    # Made-up episodes: short and day-long ones, and gaps of exactly ten minutes between devices.
    rng, episodes = random.Random(3), []
    models = {f"d{k}": f"m{k % 3}" for k in range(24)} | {"quiet": "m0"}
    for d in list(models)[:24]:
        at = START + dt.timedelta(minutes=rng.randrange(600))
        for _ in range(25):
            end = at + dt.timedelta(minutes=rng.choice([0, 0, 1, 10, 60, 2000]))
            episodes.append((d, "temp", at, end))
            at = end + dt.timedelta(minutes=rng.choice([11, 20, 30, 300, 6000]))
    df = spark.createDataFrame(episodes, "device_id string, metric_name string, episode_start timestamp, episode_end timestamp")
    got = model_wide_episodes(df, spark.createDataFrame(list(models.items()), "device_id string, model_id string")).collect()
    assert {(r.device_id, r.metric_name, r.episode_start): r.peers for r in got} == peers_of(episodes, models) and len(got) == len(episodes)
    assert {r.model_id: r.fleet for r in got} == {"m0": 9, "m1": 8, "m2": 8} and max(r.peers for r in got) == 7


def json_type(x):
    return {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}.get(type(x), "number")


def test_fields_of_unusual_payloads(spark):
    # Made-up payloads: repeated names, also inside a nested object; escapes; text that is no object.
    values = ['{"a":1,"a":2,"a":"x"}', '{"\\u0061":{"b":1,"b":2}, "device_id":"d"}', '{"":[],"A":null," a":true}', "{}", "[1]", '{"a":1}{"a":1}', '{"a":', None, ""]
    rows = [("t", 0, k, START, None, v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, key string, value string")
    got = {(r.field, r.json_type): (r.records, r.devices) for r in payload_fields(df).collect()}
    assert got == {("a", "number"): (1, 0), ("a", "string"): (1, 0), ("a", "object"): (1, 1), ("device_id", "string"): (1, 1),
                   ("", "array"): (1, 0), ("A", "null"): (1, 0), (" a", "boolean"): (1, 0)}
