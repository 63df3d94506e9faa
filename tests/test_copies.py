"""Copies of an archive compared by digests of offset ranges."""

from __future__ import annotations

import datetime as dt

import pytest

from fluxguard.session import fresh_path
from fluxguard.sources import copies

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, key string, value string"
AT = dt.datetime(2025, 6, 1)


def record(offset, value="v", key=None, partition=0, at=AT):
    return ("t", partition, offset, at, key, value)


@pytest.fixture(scope="module")
def compare(spark):
    def run(first, second):
        base = fresh_path(spark, "copies")
        for name, rows in (("a", first), ("b", second)):
            copies.write_copy(spark.createDataFrame(rows, SCHEMA), f"{base}/{name}", range_offsets=10)
            copies.write_digests(spark, f"{base}/{name}", f"{base}/{name}-digests")
        ranges = copies.differing_ranges(*[spark.read.parquet(f"{base}/{n}-digests") for n in "ab"])
        found = copies.differing_records(spark, f"{base}/a", f"{base}/b", ranges)
        return {(r.kafka_partition, r.kafka_offset): r.finding for r in found.collect()}, {(r.kafka_partition, r.offset_range) for r in ranges.collect()}, found
    return run


# Made-up records; the second copy lost, changed and gained some.
FIRST = [record(k) for k in range(40)] + [record(5, partition=1), record(41, None), record(42, "x", None), record(43, None, "x")]
SECOND = [record(k) for k in range(39, -1, -1) if k != 12] + [record(41, ""), record(42, None, "x"), record(43, None, "x"), record(60)]


def test_differences(compare):
    found, ranges, _ = compare(FIRST, SECOND)
    assert found == {(0, 12): "missing_second", (1, 5): "missing_second", (0, 41): "changed", (0, 42): "changed", (0, 60): "missing_first"}
    assert ranges == {(0, 1), (1, 0), (0, 4), (0, 6)}


def test_swapped_copies(compare):
    swap = {"missing_first": "missing_second", "missing_second": "missing_first", "changed": "changed"}
    assert compare(SECOND, FIRST)[0] == {k: swap[v] for k, v in compare(FIRST, SECOND)[0].items()}


def test_equal_copies_read_no_records(compare):
    found, ranges, _ = compare(FIRST, FIRST[::-1])
    assert found == {} and ranges == set()


def test_a_record_held_twice_is_no_difference(compare):
    assert compare(FIRST, [*FIRST, record(3)])[0] == {}


def test_only_differing_ranges_are_read(compare):
    _, _, found = compare(FIRST, SECOND)
    assert "dynamicpruning" in found._jdf.queryExecution().toString().lower()
