"""Physical plans: native expressions, checked broadcasts, pruned scans and partitions."""

from __future__ import annotations

from fluxguard.plans import queries as Q
from fluxguard.session import fresh_path
from fluxguard.sources import series_store as STORE


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_verification_is_native_and_broadcasts_keys(spark, small):
    plan = _plan(Q.verify_readings(spark, small))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_alerting_keeps_readings_in_place(spark, small):
    plan = _plan(Q.readings_with_thresholds(spark, small))
    assert "EvalPython" not in plan
    assert plan.count("BroadcastExchange") >= 2
    assert "SortMergeJoin" not in plan


def test_decoding_reads_only_needed_columns(spark, small):
    plan = Q.decode_readings(spark, small)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "kafka_ts" not in read_schema and "topic" not in read_schema and "value" in read_schema


def test_range_read_prunes_chunks_and_pushes_filters(spark, small):
    path = fresh_path(spark, "chunks")
    STORE.write_series_chunks(Q.Tables(spark, small).stored_series, path, mode="overwrite")
    df = STORE.read_series_range(spark, path, ["gw-hub-0001"], "2025-06-03 00:00:00", "2025-06-05 12:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "chunk" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "device_id" in plan.split("PushedFilters: [")[1].split("]")[0]
    assert df.count() == Q.Tables(spark, small).stored_series.where(
        "device_id = 'gw-hub-0001' and src_timestamp >= '2025-06-03' and src_timestamp < '2025-06-05 12:00'").count()


def test_chunk_layout_is_sorted_and_complete(spark, small):
    out = Q.write_series_chunks(spark, small)
    stored = Q.Tables(spark, small).stored_series
    assert out.count() == stored.count()
    assert out.where("chunk > src_timestamp or src_timestamp >= chunk + interval 1 hour").count() == 0


def test_lookups_beyond_the_broadcast_bound_give_the_same_rows(spark, small):
    from fluxguard.operators import records as R
    from fluxguard.operators.thresholds import raise_alerts, with_thresholds
    from fluxguard.operators.verification import signing_keys, verify_with_keys
    t = Q.Tables(spark, small)
    decoded = R.decode_signed_readings(t.raw_records, keep_raw=False)
    keys = signing_keys(t.device_registry)
    readings = decoded.drop("signature")
    broadcast = verify_with_keys(decoded, keys)
    b = raise_alerts(with_thresholds(readings, t.device_registry, t.model_params))
    want_status, want_alerts = broadcast.collect(), b.collect()
    # As for a registry too large for any broadcast: no hint, and no size-based one either.
    keys_conf = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys_conf}
    try:
        for k in keys_conf:
            spark.conf.set(k, "-1")
        shuffled = verify_with_keys(decoded, keys, max_broadcast_rows=0)
        assert "SortMergeJoin" in _plan(shuffled) or "ShuffledHashJoin" in _plan(shuffled)
        got_status = shuffled.collect()
        a = raise_alerts(with_thresholds(readings, t.device_registry, t.model_params, max_broadcast_rows=0))
        got_alerts = a.collect()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    from compare import key, norm
    rows = lambda rs: sorted((tuple(norm(x) for x in r) for r in rs), key=key)
    assert rows(got_status) == rows(want_status)
    assert rows(got_alerts) == rows(want_alerts)


def test_recommended_partition_sizing():
    from fluxguard.session import MIB, recommended_settings
    small = recommended_settings(10 * MIB, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    hundred_tb = recommended_settings(100 * 1024 ** 4, 8000)
    assert int(hundred_tb["spark.sql.shuffle.partitions"]) == 409600
    assert hundred_tb["spark.sql.files.maxPartitionBytes"] == str(128 * MIB)


def test_sizing_reads_input_sizes(spark, small):
    from fluxguard.session import input_bytes, size_for_input
    n = input_bytes(spark, [f"{small}/raw_records.parquet"])
    assert n > 0
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
             "spark.sql.files.maxPartitionBytes"]
    saved = {k: spark.conf.get(k) for k in names}
    try:
        assert size_for_input(spark, [f"{small}/raw_records.parquet"])["spark.sql.shuffle.partitions"] == str(
            2 * spark.sparkContext.defaultParallelism)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
