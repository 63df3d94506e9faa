"""Alert episodes seen across all devices of a model.

Whether two devices alert at the same time is a join of overlapping intervals, and a
fault of a whole model would pair every device with every other. So devices are
counted, never paired. For any instant, at most one episode of a device is the first
to end at or after it. A device alerts within a window if that episode of the
window's start begins before the window ends. Both conditions are counted over sorted
arrays, one day of a model's metric at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["device_id", "metric_name"]
DAY_MICROS = 86_400_000_000

# Ships this module's code with the function that runs in Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_below(x: np.ndarray, y: np.ndarray, x_under: np.ndarray, y_upto: np.ndarray) -> np.ndarray:
    """For each query, how many points have ``x < x_under`` and ``y <= y_upto``.

    Points are put in order of x, so a query asks about the first few of them. These are
    made up of blocks whose sizes are powers of two, and within a block y is sorted.
    """
    n, by_x, by_y = len(x), np.argsort(x, kind="stable"), np.sort(y)
    first = np.searchsorted(x[by_x], x_under, "left")
    rank, limit = np.searchsorted(by_y, y[by_x], "left"), np.searchsorted(by_y, y_upto, "right")
    found, size = np.zeros(len(first), dtype=np.int64), 1
    while size <= n:
        blocks = np.sort(np.arange(n) // size * (n + 1) + rank)
        asked = np.flatnonzero(first & size)
        block = first[asked] // (2 * size) * 2
        found[asked] += np.searchsorted(blocks, block * (n + 1) + limit[asked], "left") - block * size
        size *= 2
    return found


def _count_peers(day: pd.DataFrame) -> pd.DataFrame:
    """Peers of the episodes whose window starts on this day."""
    own = day[day["_own"]]
    ended = np.searchsorted(np.sort(day["_end"].to_numpy()), own["_from"].to_numpy(), "left")
    within = count_below(*(day[c].to_numpy() for c in ("_previous", "_start")), *(own[c].to_numpy() for c in ("_from", "_to")))
    return own[[*SERIES, "_start", "_end", "model_id"]].assign(peers=within - ended - 1)  # without the device itself


def model_wide_episodes(episodes: DataFrame, devices: DataFrame, reach_seconds: float = 600.0) -> DataFrame:
    """Each episode with ``peers``, the other devices of its model that alerted on the same metric
    at most ``reach_seconds`` before or after it, and ``fleet``, the model's registered devices.

    Episodes of one device and metric lie more than ``reach_seconds`` apart. A task holds the
    episodes of one model, metric and day, however many alerts they stand for.
    """
    reach = int(reach_seconds * 1_000_000)
    start, end = F.unix_micros("episode_start").alias("_start"), F.unix_micros("episode_end").alias("_end")
    known = episodes.join(devices.select("device_id", "model_id"), "device_id").select(*SERIES, "model_id", start, end)
    before = F.lag("_end").over(Window.partitionBy(*SERIES).orderBy("_start"))
    spans = known.withColumns({"_previous": F.coalesce(before, F.lit(-(1 << 62))), "_from": F.col("_start") - reach, "_to": F.col("_end") + reach})
    widest = spans.groupBy("model_id", "metric_name").agg(F.max(F.col("_to") - F.col("_from")).alias("_widest"))
    # No window that starts earlier than this reaches the episode.
    earliest = F.greatest(F.col("_previous"), F.col("_start") - F.col("_widest"))
    days = F.sequence(F.floor(earliest / DAY_MICROS), F.floor(F.col("_end") / DAY_MICROS))
    placed = spans.join(widest, ["model_id", "metric_name"]).withColumn("_day", F.explode(days)).withColumn(
        "_own", F.col("_day") == F.floor(F.col("_from") / DAY_MICROS)).drop("_widest")
    counted = placed.groupBy("model_id", "metric_name", "_day").applyInPandas(
        _count_peers, "device_id string, metric_name string, _start bigint, _end bigint, model_id string, peers bigint")
    fleets = devices.groupBy("model_id").agg(F.count(F.lit(1)).alias("fleet"))
    return counted.join(fleets, "model_id").select(
        *SERIES, F.timestamp_micros("_start").alias("episode_start"), F.timestamp_micros("_end").alias("episode_end"), "model_id", "peers", "fleet")
