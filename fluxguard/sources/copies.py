"""Comparing two copies of a topic's archive by digests of offset ranges.

A copy is laid out in one folder per range of offsets. Each site digests its own copy;
only the digests travel. Records are then read from the ranges whose digests differ,
and from no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxguard.operators.joins import bounded_broadcast

RECORD = ["topic", "kafka_partition", "kafka_offset"]
RANGE = ["topic", "kafka_partition", "offset_range"]
CONTENT = ["kafka_ts", "key", "value"]

# Offsets in a range: a few hundred megabytes of records.
RANGE_OFFSETS = 1_000_000


def write_copy(records: DataFrame, path: str, range_offsets: int = RANGE_OFFSETS) -> None:
    """Lay topic records out by offset range."""
    ranged = records.select(*RECORD, *CONTENT, F.floor(F.col("kafka_offset") / range_offsets).alias("offset_range"))
    ranged.repartition(*RANGE).write.partitionBy("offset_range").parquet(path)


def _digest() -> list[Column]:
    """Independent of row order and file layout; null and empty text differ."""
    fields = [F.col(c) for c in [*RECORD, *CONTENT]] + [F.col(c).isNull() for c in CONTENT]
    return [F.count(F.lit(1)).alias("records"), F.bit_xor(F.xxhash64(*fields)).alias("digest"),
            F.bit_xor(F.xxhash64(F.lit("second"), *fields)).alias("second_digest")]


def write_digests(spark: SparkSession, copy: str, path: str) -> None:
    """One row per offset range of a copy: its number of records and two hashes over them."""
    spark.read.parquet(copy).groupBy(*RANGE).agg(*_digest()).write.parquet(path)


def differing_ranges(first: DataFrame, second: DataFrame) -> DataFrame:
    """Ranges whose digests differ or that only one copy has."""
    sums = ["records", "digest", "second_digest"]
    sides = first.select(*RANGE, F.struct(*sums).alias("_first")).join(second.select(*RANGE, F.struct(*sums).alias("_second")), RANGE, "full")
    return sides.where(~F.col("_first").eqNullSafe(F.col("_second"))).select(*RANGE)


def differing_records(spark: SparkSession, first: str, second: str, ranges: DataFrame) -> DataFrame:
    """Records of the given ranges on which two copies differ: ``missing_first``, ``missing_second``
    or ``changed``. A record that a copy holds several times counts once.

    ``ranges`` comes from :func:`differing_ranges` as a plan, not as a table: Spark skips the
    folders of all other ranges only where it sees the filter that chose them.
    """
    wanted = bounded_broadcast(ranges)
    content = F.struct(*CONTENT)

    def side(path: str, name: str) -> DataFrame:
        rows = spark.read.parquet(path).join(wanted, RANGE, "left_semi")
        return rows.groupBy(*RECORD).agg(F.struct(F.min(content), F.max(content)).alias(name))

    both = side(first, "_first").join(side(second, "_second"), RECORD, "full")
    finding = (F.when(F.col("_first").isNull(), "missing_first").when(F.col("_second").isNull(), "missing_second")
               .when(~F.col("_first").eqNullSafe(F.col("_second")), "changed"))
    return both.select(*RECORD, finding.alias("finding")).where(F.col("finding").isNotNull())
