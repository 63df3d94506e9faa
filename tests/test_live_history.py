"""Streams that remember: dated subscriptions, alert episodes, archive compaction and batch folders, however batches are cut."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.plans import queries as Q
from fluxguard.session import fresh_path, local_path
from fluxguard.sources import compaction as C
from fluxguard.sources import folders
from fluxguard.sources.topics import Topic, read_topic_stream
from fluxguard.streaming import episodes as EP
from fluxguard.streaming import jobs as SJ


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def arrivals(spark, small):
    """The raw and the alert topic, each shuffled into four files: one per micro-batch."""
    t, base = Q.Tables(spark, small), fresh_path(spark, "arrivals")
    for name in ("raw_records", "alert_records"):
        rows = getattr(t, name).select(*[f.name for f in S.TOPIC_RECORD.fields])
        rows.repartition(4, F.xxhash64("kafka_offset")).write.parquet(f"{base}/{name}")
    return base


def topic(spark, arrivals, name):
    return read_topic_stream(spark, Topic(path=f"{arrivals}/{name}", max_files_per_trigger=1))


def lose_last_commit(checkpoint):
    commits = os.path.join(local_path(checkpoint), "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))


def test_many_series_share_a_merging_step(spark):
    # Made-up alerts of 600 devices, two batches: every third device alerts again, near its first alert or an hour later.
    base, schema = fresh_path(spark, "shared"), "device_id string, metric_name string, src_timestamp timestamp, alert_type string"
    for k in range(2):
        rows = spark.range(0, 600, 1 + 2 * k).selectExpr(
            "concat('d', id) as device_id", "'m' as metric_name",
            f"timestamp'2025-06-01 12:00:00' + make_interval(0, 0, 0, 0, 0, 0, {k} * if(id % 2 = 0, 600, 3600)) as src_timestamp", f"'{S.ALERT_UPPER}' as alert_type")
        rows.coalesce(1).write.mode("append").parquet(f"{base}/in")
        query = EP.start_episodes(spark.readStream.schema(schema).parquet(f"{base}/in"), f"{base}/updates", f"{base}/cp")
        query.awaitTermination()
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 128
    got = {(r.device_id, r.episode_start.minute + 60 * r.episode_start.hour): r.alerts for r in EP.read_episodes(spark, f"{base}/updates").collect()}
    assert got == {(f"d{i}", 720): 1 + (i % 6 == 0) for i in range(600)} | {(f"d{i}", 780): 1 for i in range(3, 600, 6)}


def test_late_alert_joins_two_episodes(spark):
    base, schema = fresh_path(spark, "joined"), "device_id string, metric_name string, src_timestamp timestamp, alert_type string"
    seen = []
    # Made-up alerts around midnight; the third closes the gap between the first two.
    for k, at in enumerate(["2025-06-01 23:50:00", "2025-06-02 00:10:00", "2025-06-02 00:00:00"]):
        rows = spark.createDataFrame([("d", "m", at, S.ALERT_UPPER)], "device_id string, metric_name string, at string, alert_type string")
        rows.select("device_id", "metric_name", F.col("at").cast("timestamp").alias("src_timestamp"), "alert_type").coalesce(1).write.mode("append").parquet(f"{base}/in")
        EP.start_episodes(spark.readStream.schema(schema).parquet(f"{base}/in"), f"{base}/updates", f"{base}/cp").awaitTermination()
        seen.append([(r.alerts, (r.episode_end - r.episode_start).seconds) for r in EP.read_episodes(spark, f"{base}/updates").collect()])
    assert seen == [[(1, 0)], [(1, 0), (1, 0)], [(3, 1200)]]


def test_compaction(spark, small, arrivals, monkeypatch):
    archive, base = fresh_path(spark, "archive"), fresh_path(spark, "archive-run")
    want = Q.archive_job(spark, small)

    def fill():
        SJ.start_archive(topic(spark, arrivals, "raw_records"), archive, f"{base}/cp", {"availableNow": True}).awaitTermination()

    fill()
    before = len(C.read_compacted(spark, archive).inputFiles())
    enter = C._enter
    monkeypatch.setattr(C, "_enter", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))  # cut off before the log entry
    with pytest.raises(KeyboardInterrupt):
        C.compact_archive(spark, archive)
    assert len(C.read_compacted(spark, archive).inputFiles()) == before
    monkeypatch.setattr(C, "_enter", enter)
    assert C.compact_archive(spark, archive) == before and C.compact_archive(spark, archive) == 0
    assert len(C.read_compacted(spark, archive).inputFiles()) < before and same(C.read_compacted(spark, archive), want)
    with pytest.raises(RuntimeError):
        C._enter(spark, archive, 0, "late")
    for _ in range(2):  # later files of the stream are read together with the compacted ones
        spark.read.parquet(f"{arrivals}/raw_records").coalesce(1).write.mode("append").parquet(f"{arrivals}/raw_records")
        fill()
        now = C.read_compacted(spark, archive)
        assert same(now, want) is False and now.count() == spark.read.parquet(f"{arrivals}/raw_records").count()
        C.compact_archive(spark, archive)
        assert C.read_compacted(spark, archive).count() == now.count()


def test_batch_folder_cut_off_while_moving(spark, monkeypatch):
    base, moves, calls = fresh_path(spark, "cut"), folders.move, []

    def write(path):
        calls.append(path)
        spark.range(100).repartition(5).write.mode("overwrite").parquet(path)

    def broken(spark, source, target):
        if len(calls) == 1 and folders.exists(spark, f"{base}/batch=1"):
            calls.append("cut")
            raise OSError("cut off")
        moves(spark, source, target)

    monkeypatch.setattr(folders, "move", broken)
    with pytest.raises(OSError):
        folders.write_once(spark, base, "batch=1", write)
    for _ in range(2):
        folders.write_once(spark, base, "batch=1", write)
        assert sorted(r.id for r in spark.read.parquet(f"{base}/batch=1").collect()) == list(range(100))
    assert len(calls) == 2
