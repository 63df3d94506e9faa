"""Exponentially weighted running baseline per series, computed chunk by chunk.

s1 = x1 and s_i = alpha*x_i + (1 - alpha)*s_(i-1). The recurrence is linear,
so a chunk of m rows maps its incoming state s_in to
s_out = (1 - alpha)^m * s_in + L, where L is the chunk's own result started
from zero. A chunk is one series' rows of one UTC day, so a long series is split
over many tasks. Each partition's Arrow batches are scanned once to get every
row's local value. The per-chunk (m, L) summaries, one row per series and day, are
scanned in order to get each chunk's incoming state, and the final value of each
row is one native expression.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxguard.operators.scans import day_chunk

KEYS = ["device_id", "metric_name"]

# The Arrow-batch functions below run in Python workers; shipping this module's
# code with them means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCAL_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("_chunk", T.IntegerType()),
    T.StructField("src_timestamp", T.TimestampType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("_pos", T.LongType()),
    T.StructField("_local", T.DoubleType()),
])

_CARRY_SCHEMA = "device_id string, metric_name string, _chunk int, _s_in double, _is_first boolean"


def _group_starts(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """True where a row starts a new group of ``cols`` (rows are sorted by them)."""
    start = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        start[0] = True
        for c in cols:
            v = pdf[c].to_numpy()
            start[1:] |= v[1:] != v[:-1]
    return start


def _decayed_sums(x: np.ndarray, place: np.ndarray, decay: float) -> np.ndarray:
    """s_i = x_i + decay * s_(i-1) within runs of rows; ``place`` counts a run's rows from 0.

    Each step doubles how many rows a sum covers.
    """
    s, step = x.copy(), 1
    while step <= place.max(initial=0):
        later = np.flatnonzero(place >= step)
        # Never quite zero, so that an infinite value stays infinite.
        s[later] += max(decay ** step, np.finfo(float).tiny) * s[later - step]
        step *= 2
    return s


def _local_scan(alpha: float):
    """Each chunk's recurrence started from zero, over sorted partition batches.

    A chunk may continue into the next Arrow batch, so the running state is
    carried from batch to batch within the partition.
    """
    decay = 1.0 - alpha

    def scan(batches):
        last_chunk, state, position = None, 0.0, -1
        for pdf in batches:
            if not len(pdf):
                continue
            starts = np.flatnonzero(_group_starts(pdf, [*KEYS, "_chunk"]))
            length = np.diff(np.append(starts, len(pdf)))
            place = np.arange(len(pdf)) - np.repeat(starts, length)
            local = _decayed_sums(alpha * pdf["metric_value"].to_numpy(dtype="float64"), place, decay)
            if tuple(pdf.iloc[0][[*KEYS, "_chunk"]]) == last_chunk:
                carried = slice(0, length[0])
                local[carried] += decay ** (place[carried] + 1) * state
                place[carried] += position + 1
            last_chunk, state, position = tuple(pdf.iloc[-1][[*KEYS, "_chunk"]]), local[-1], place[-1]
            yield pdf.assign(_pos=place, _local=local)

    return scan


def _carry_scan(alpha: float):
    """Incoming state of every chunk, scanning chunk summaries in order per series."""
    decay = 1.0 - alpha

    def scan(batches):
        prev_key, state = None, np.nan
        for pdf in batches:
            if not len(pdf):
                continue
            s_in = np.empty(len(pdf))
            first = np.zeros(len(pdf), dtype=bool)
            keys = pdf[KEYS].itertuples(index=False, name=None)
            m = pdf["_m"].to_numpy()
            last_local = pdf["_last_local"].to_numpy(dtype="float64")
            first_x = pdf["_first_x"].to_numpy(dtype="float64")
            for i, key in enumerate(keys):
                if key != prev_key:
                    state = first_x[i]  # s1 = x1: as if the state before the series were x1
                    first[i] = True
                    prev_key = key
                s_in[i] = state
                state = decay ** int(m[i]) * state + last_local[i]
            out = pdf[["device_id", "metric_name", "_chunk"]].copy()
            out["_s_in"] = s_in
            out["_is_first"] = first
            yield out

    return scan


def ewma_baseline(series: DataFrame, alpha: float = 0.2) -> DataFrame:
    """device_id, metric_name, src_timestamp, ewma and deviation (x_i - s_(i-1); null first).

    NaN values propagate into every later value of the series.
    """
    ordered = series.select(*KEYS, day_chunk("src_timestamp").alias("_chunk"), "src_timestamp", "metric_value") \
        .repartition(*KEYS, "_chunk").sortWithinPartitions(*KEYS, "_chunk", "src_timestamp")
    local = ordered.mapInPandas(_local_scan(alpha), _LOCAL_SCHEMA)
    summary = local.groupBy(*KEYS, "_chunk").agg(
        F.count(F.lit(1)).alias("_m"),
        F.max_by("_local", "_pos").alias("_last_local"),
        F.min_by("metric_value", "_pos").alias("_first_x"),
    )
    carried = summary.repartition(*KEYS).sortWithinPartitions(*KEYS, "_chunk").mapInPandas(
        _carry_scan(alpha), _CARRY_SCHEMA)
    joined = local.join(carried, [*KEYS, "_chunk"])
    decay = F.lit(1.0 - alpha)
    with_ewma = joined.withColumn("ewma", F.col("_local") + F.pow(decay, F.col("_pos") + 1) * F.col("_s_in"))
    in_chunk = Window.partitionBy(*KEYS, "_chunk").orderBy("_pos")
    prev = F.when(F.col("_pos") == 0, F.when(~F.col("_is_first"), F.col("_s_in"))).otherwise(
        F.lag("ewma").over(in_chunk))
    return with_ewma.select(*KEYS, "src_timestamp", "ewma", (F.col("metric_value") - prev).alias("deviation"))
