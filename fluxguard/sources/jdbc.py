"""Relational sources and sinks: the registry and the time-series table over JDBC.

Dimensions are read with column pruning (the secret only when asked for) and,
when a numeric partition column is given, in parallel ranges. Secrets stored
encrypted in the database are decrypted by the database itself, through a
query passed to the reader. The series table is appended replay-safely: only
keys not yet stored are written, found by reading the batch's time range from
the table (the range predicate is pushed into the database query).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.operators import series as SE


@dataclass(frozen=True)
class JdbcTable:
    """A table (or query) behind a JDBC URL; credentials go in ``properties``."""

    url: str
    table: str | None = None
    query: str | None = None
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None

    def options(self) -> dict:
        opts = {"url": self.url, **self.properties}
        if self.query:
            opts["query"] = self.query
        else:
            opts["dbtable"] = self.table
        if self.partition_column:
            opts.update(partitionColumn=self.partition_column, lowerBound=str(self.lower_bound),
                        upperBound=str(self.upper_bound), numPartitions=str(self.num_partitions))
        return opts


def read_dimension(spark: SparkSession, source: JdbcTable, columns: list[str]) -> DataFrame:
    """Read a dimension table, selecting only ``columns`` (pruned in the database query)."""
    return spark.read.format("jdbc").options(**source.options()).load().select(*columns)


def read_devices(spark: SparkSession, source: JdbcTable) -> DataFrame:
    """Registry attributes without the secret."""
    return read_dimension(spark, source, S.DEVICE_ATTRIBUTES)


def read_secrets(spark: SparkSession, url: str, decrypting_query: str, properties: dict | None = None) -> DataFrame:
    """(device_id, secret) from a query that decrypts the secret inside the database,
    e.g. ``SELECT device_id, decrypt(secret, ...) AS secret FROM device``.
    The query text carries key material, so it is redacted from plans by the
    session's redaction pattern."""
    src = JdbcTable(url=url, query=decrypting_query, properties=properties or {})
    return read_dimension(spark, src, ["device_id", "secret"]).withColumn("secret", F.col("secret").cast("binary"))


def _stored_keys_in_range(spark: SparkSession, target: JdbcTable, lo, hi) -> DataFrame:
    table = spark.read.format("jdbc").options(**target.options()).load()
    return table.where((F.col("src_timestamp") >= F.lit(lo)) & (F.col("src_timestamp") <= F.lit(hi))).select(
        *S.SERIES_KEY)


def publish_series(batch: DataFrame, target: JdbcTable) -> DataFrame:
    """Append the batch's new keys to the series table; returns the rejected rows.

    Rows with a null field are set aside (the table is NOT NULL); a key already
    stored keeps its row; a new key is written once with its smallest value.
    Re-running the same batch writes nothing new.
    """
    accepted, rejected = SE.split_complete(batch.select(*S.READING_FIELDS))
    bounds = SE.time_bounds(accepted)
    if bounds is not None:
        stored = _stored_keys_in_range(batch.sparkSession, target, *bounds)
        fresh = SE.new_rows(accepted, stored)
        fresh.write.format("jdbc").options(**target.options()).mode("append").save()
    return rejected


def publish_series_stream(records: DataFrame, target: JdbcTable, checkpoint: str, rejected: str,
                          trigger: dict | None = None):
    """Streaming form of :func:`publish_series` on a three-second trigger."""
    from fluxguard.operators import records as R
    from fluxguard.streaming.jobs import batch_folder

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_series(R.decode_readings(batch), target).write.mode("overwrite").parquet(
            batch_folder(rejected, batch_id))

    return records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"processingTime": "3 seconds"})).start()
