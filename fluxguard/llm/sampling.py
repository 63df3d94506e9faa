"""Training rows for small models: splits by id and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """Whether a row belongs to the third of all ids that no model learns from; a null id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def stratified(df: DataFrame, label: str, doc_id: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label (all, if fewer), chosen by a hash of the id."""
    counts = df.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == value, F.lit(rows / n)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < share * (1 << 20))
