"""Fact-to-dimension lookups with a checked broadcast.

A dimension table is broadcast only after its row count has been measured
against a bound; above the bound the lookup falls back to a shuffle join, where
adaptive execution splits skewed keys (one gateway device may send a large
share of all readings). A lookup never changes the number of fact rows.

Small tables that are themselves derived from the facts (the keys that repeat,
the payloads that collide) are not counted up front, which would compute them
twice; they are joined plainly and adaptive execution turns the join into a
broadcast once the shuffle that produced them has measured their actual size
(``spark.sql.adaptive.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor. Device
# and secret rows are a few hundred bytes, so this stays well under 1 GiB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when the dimension holds at most ``max_rows`` rows, else ``dim``."""
    if max_rows <= 0 or dim.isStreaming:
        return dim
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def lookup(facts: DataFrame, dim: DataFrame, on: list[str], how: str = "left",
           max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a dimension keyed by ``on`` (the dimension must be unique on it)."""
    return facts.join(bounded_broadcast(dim, max_broadcast_rows), on=on, how=how)
