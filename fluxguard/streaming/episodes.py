"""Alert episodes as a stream: runs of a series' alerts that grow, and merge when a late alert closes a gap.

State is kept per UTC day and part of the series, so many series are merged in one
step, the work is spread over tasks and no state grows beyond a day's episodes, however
long the stream runs. Each batch writes the episodes of every series and day that it
changed; the latest version of a day counts. Episodes that touch across midnight are
joined when the result is read.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fluxguard import schemas as S
from fluxguard.operators.scans import day_chunk
from fluxguard.streaming.jobs import Trigger, batch_folder, use_disk_state

GAP_SECONDS = 600
# Parts that the series of a day are dealt to. A checkpoint holds for the number it began with.
PARTS = 128
_KEY = ["device_id", "metric_name", "day"]
_EPISODES = ["device_id", "metric_name", "starts", "ends", "alerts", "upper_alerts"]
_ROWS = "device_id string, metric_name string, starts long, ends long, alerts long, upper_alerts long, day int"
_STATE = "device_id array<string>, metric_name array<string>, starts array<long>, ends array<long>, alerts array<long>, upper_alerts array<long>"


def _merger(gap: int):
    """The state function; it carries its own code to the executors."""
    import numpy as np
    import pandas as pd

    day_length, columns = 86_400_000_000, _EPISODES

    def series_of(device: np.ndarray, metric: np.ndarray) -> np.ndarray:
        (d, _), (m, metrics) = (pd.factorize(c, use_na_sentinel=False) for c in (device, metric))
        return pd.factorize(d * len(metrics) + m)[0]

    def merge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        day = int(key[1])
        known = [np.array(c, t) for c, t in zip(state.get if state.exists else [[]] * 6, [object] * 2 + [np.int64] * 4, strict=True)]
        changed = np.zeros(len(known[0]), bool)
        for frame in frames:
            at, upper = frame["at"].to_numpy(np.int64), frame["upper"].to_numpy(np.int64)
            new = frame["device_id"].to_numpy(object), frame["metric_name"].to_numpy(object), at, at, np.ones_like(at), upper
            device, metric, start, end, alerts, uppers = (np.concatenate(c) for c in zip(known, new, strict=True))
            # All series on one time line, each a day and more than a gap after the one before.
            shift = series_of(device, metric) * (day_length + gap + 1) - day * day_length
            order = np.argsort(start + shift, kind="stable")
            start, end = (start + shift)[order], np.maximum.accumulate((end + shift)[order])
            first = np.flatnonzero(np.append(True, start[1:] > end[:-1] + gap))
            one = order[first]
            known = [device[one], metric[one], start[first] - shift[one], np.maximum.reduceat(end, first) - shift[one],
                     np.add.reduceat(alerts[order], first), np.add.reduceat(uppers[order], first)]
            changed = np.logical_or.reduceat(np.append(changed, np.ones(len(at), bool))[order], first)
        state.update(tuple(c.tolist() for c in known))
        series = series_of(*known[:2])
        yield pd.DataFrame(dict(zip(columns, known, strict=True)) | {"day": day})[np.isin(series, series[changed])]

    return merge


def start_episodes(alerts: DataFrame, updates: str, checkpoint: str, gap_seconds: int = GAP_SECONDS, trigger: Trigger | None = None,
                   name: str | None = None) -> StreamingQuery:
    """Alert stream -> the episodes of each series' changed days in ``updates/batch=N``.

    Alerts may come in any order and however late. A redone batch starts from the state
    before it and replaces what it wrote.
    """
    use_disk_state(alerts.sparkSession)
    keyed = alerts.where("src_timestamp is not null").select(
        "device_id", "metric_name", day_chunk("src_timestamp").alias("day"), F.unix_micros("src_timestamp").alias("at"),
        (F.col("alert_type") == S.ALERT_UPPER).cast("long").alias("upper"))
    parted = keyed.withColumn("part", F.pmod(F.xxhash64("device_id", "metric_name"), F.lit(PARTS)))
    changed = parted.groupBy("part", "day").applyInPandasWithState(
        _merger(gap_seconds * 1_000_000), _ROWS, _STATE, "update", GroupStateTimeout.NoTimeout)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Always run, also when redone: the state of the batch is saved by running it.
        batch.write.mode("overwrite").parquet(batch_folder(updates, batch_id))

    writer = changed.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return (writer.queryName(name) if name else writer).start()


def read_episodes(spark: SparkSession, updates: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The current episodes: (device_id, metric_name, episode_start, episode_end, alerts, upper_alerts)."""
    latest = F.max("batch").over(Window.partitionBy(*_KEY))
    parts = spark.read.parquet(updates).withColumn("_latest", latest).where("batch = _latest").select(*_EPISODES)
    in_series = Window.partitionBy("device_id", "metric_name").orderBy("starts")
    apart = F.col("starts") > F.lag("ends").over(in_series) + gap_seconds * 1_000_000
    numbered = parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("long")).withColumn("_episode", F.sum("_new").over(in_series))
    return numbered.groupBy("device_id", "metric_name", "_episode").agg(
        F.timestamp_micros(F.min("starts")).alias("episode_start"), F.timestamp_micros(F.max("ends")).alias("episode_end"),
        F.sum("alerts").alias("alerts"), F.sum("upper_alerts").alias("upper_alerts")).drop("_episode")
