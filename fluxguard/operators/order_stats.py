"""Exact order statistics per group with bounded state.

The k-th smallest value of a group is found by two rounds of counting instead
of sorting or collecting the group: count rows per coarse bucket, locate the
bucket holding rank k from the (small) bucket histogram, then count exact
values inside that one bucket only. Both rounds are ordinary aggregations
that combine map-side, so a group holding a large share of all rows is never
gathered into one task; what is scanned in order is a histogram whose size
depends on the value range, not on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(counts: DataFrame, keys: list[str], value: str, k: Column, bucket_width: int, count: str) -> DataFrame:
    """Per group: the ``k``-th smallest of the integer column ``value`` (1-based).

    ``counts`` holds keys, ``value`` (a bigint, never null) and how often it occurs
    (``count``); ``k`` is an expression over the group's row count ``_n``. Returns keys
    and ``kth``.
    """
    # The default is never used; it tells the planner that buckets are never null, so that
    # all branches read the counts alike.
    bucket = F.coalesce(F.floor(F.col(value) / F.lit(bucket_width)), F.lit(0))
    base = counts.select(*keys, F.col(value).alias("_v"), F.col(count).alias("_c"), bucket.alias("_b"))
    coarse = base.groupBy(*keys, "_b").agg(F.sum("_c").alias("_c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    located = coarse.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(group)}).withColumn("_k", k).where(
        (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    ).select(*keys, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_rank_in_b"))
    inside = base.join(located, [*keys, "_b"])
    fine = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return inside.withColumn("_cum", F.sum("_c").over(fine)).where(
        (F.col("_cum") >= F.col("_rank_in_b")) & (F.col("_cum") - F.col("_c") < F.col("_rank_in_b"))
    ).select(*keys, F.col("_v").alias("kth"))
