"""Kept columns whose names an operator also uses for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered(docs: DataFrame, keep: list[str], **own: str) -> tuple[DataFrame, list[str]]:
    """The kept columns under numbers, and the ``own`` columns under the operator's names for them."""
    names = [f"_{i}" for i in range(len(keep))]
    return docs.select(*[docs[c].alias(n) for c, n in zip(keep, names, strict=True)], *[docs[c].alias(n) for n, c in own.items()]), names


def named(found: DataFrame, keep: list[str]) -> DataFrame:
    """Give the leading columns of a result their names back; a finding replaces a kept column of its name."""
    more = found.columns[len(keep):]
    taken = {c.lower() for c in more}
    replaced = [found.columns[i] for i, c in enumerate(keep) if c.lower() in taken]
    return found.drop(*replaced).toDF(*[c for c in keep if c.lower() not in taken], *more)
