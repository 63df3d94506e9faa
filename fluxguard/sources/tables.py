"""Loading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Shuffling this much costs less than leaving task slots idle.
SPREAD_BYTES = 1 << 30


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<name>.parquet`` file or folder).

    Times in the tables are UTC instants stored without a zone; they are read as
    instants (``timestamp``) so every operator works in one time type. With
    ``spread``, a table of up to ``SPREAD_BYTES`` goes through :func:`spread_rows`; the
    layout of a larger one is left alone.
    """
    df = as_instants(spark.read.parquet(table_path(tables_dir, name)))
    return spread_rows(df) if spread and scan_bytes(df) <= SPREAD_BYTES else df


def scan_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, as the planner knows it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread a small table or micro-batch over all task slots when it has fewer splits.

    A file with a single row group would otherwise feed all per-row work (JSON
    parsing, HMAC) through one task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def as_instants(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to instants (the session zone is UTC)."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ])
