"""URL allow and block rules applied by a sort-merge range join.

A rule is a host and a path prefix. It fits a URL whose host is the rule's host or
a subdomain of it and whose path starts with the rule's path; the longest fitting
rule decides. A rule's canonical key is its host with the labels reversed and ended
by a slash, followed by the path (``org.example//es/``), so the URLs that it fits form one interval of
keys. A URL has one key for its host and one for each parent domain.

Keys of rules and URLs are sorted together. One sweep over a sorted range keeps the
stack of rules whose interval is open; intervals nest, so the top is the longest.
Ranges are cut at sampled places and a rule goes to every range that its interval
meets. Equal URLs are judged once, so a hot URL is one row. A key that many hosts share,
such as that of all home pages in one top-level domain, is itself cut by a hash of the URL.

A null URL, or one without ``://``, has an empty host and path. A URL that no rule
fits gets ``default``. Of rules that are equally long, the one with the longer host
decides, then a block.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxguard.llm.columns import named, numbered

# Keys that cut the sorted order into ranges are chosen from so many sampled ones.
SAMPLED_KEYS = 20_000


_AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_ALL = chr(0x10FFFF)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, with A-Z lower-cased, and the path up to ``?`` or ``#``."""
    host = F.translate(F.regexp_extract(url, _AUTHORITY, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _AUTHORITY, 2), F.lit(""))


def canonical_keys(host: Column, path: Column) -> Column:
    """One key for each domain that the host belongs to, from its last label to all of them."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("/"), path))


def _range_of(cuts: list[str]):
    """A function that numbers the range in which a key lies."""
    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: bisect.bisect_right(cuts, key)).astype("int32")

    return number


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each URL key the innermost rule whose interval is open at it."""
    here, stack = None, []
    for frame in frames:
        found = []
        for number, key, rule, verdict, size, host, path in frame.itertuples(index=False):
            if number != here:
                here, stack = number, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict, size))
            elif stack:
                found.append((host, path, *stack[-1][1:]))
        yield pd.DataFrame(found, columns=["host", "path", "rule", "verdict", "host_size"])


def apply_rules(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url", default: str = "allow") -> DataFrame:
    """The ``keep`` columns of every row with host, path, the deciding rule (null for none) and the verdict.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``); rows
    with a null in them are ignored.
    """
    rows, names = numbered(pages, keep, url=url)
    host, path = host_and_path(F.col("url"))
    judged = rows.select(*names, host.alias("_host"), path.alias("_path"))
    urls = judged.select(F.col("_host").alias("host"), F.col("_path").alias("path")).distinct()
    keys = urls.select("host", "path", F.explode(canonical_keys(F.col("host"), F.col("path"))).alias("key")) \
        .withColumn("place", F.concat("key", F.lit("\0"), F.hex(F.xxhash64("host", "path"))))
    ranges = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r.place for r in keys.select("place").orderBy(F.xxhash64("place")).limit(SAMPLED_KEYS).collect())
    cuts = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []
    number = _range_of(cuts)

    ruled = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("/"), "path").alias("key"),
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_size"))
    spread = ruled.withColumn("number", F.explode(F.sequence(number("key"), number(F.concat("key", F.lit(_AFTER_ALL))))))
    columns = ["number", "key", "rule", "verdict", "host_size", "host", "path"]
    nothing = F.lit(None).cast("string")
    both = spread.withColumns({"host": nothing, "path": nothing}).select(columns).union(
        keys.withColumns({"number": number("place"), "rule": nothing, "verdict": nothing, "host_size": F.lit(0)}).select(columns))
    fits = both.repartition("number").sortWithinPartitions("number", "key", F.col("rule").isNull(), "verdict") \
        .mapInPandas(_sweep, "host string, path string, rule string, verdict string, host_size int")
    longest = F.struct(F.length("rule"), "host_size", "verdict")
    best = fits.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max_by(F.struct("rule", "verdict"), longest).alias("_best"))
    return named(judged.join(best, ["_host", "_path"], "left").select(
        *names, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict")), keep)
