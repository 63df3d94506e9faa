"""Exact removal of long repeated byte strings with prefix-free parsing.

A string of ``width`` bytes is repeated when it also starts anywhere else in the
corpus. Comparing all suffixes of the corpus is avoided in two steps:

* Parsing. Every ``width``-byte string has one trigger: the place of the smallest
  rolling hash inside it. Consecutive starts with the same trigger form a phrase,
  and neighbouring phrases overlap by ``width - 1`` bytes, so each string lies in
  exactly one phrase and equal strings have equal triggers. Copied text gives the
  same phrases again, so the dictionary of distinct phrases stays small.
* Dictionary. A phrase that occurs twice is repeated as a whole. Where phrases
  differ around a common trigger, their suffixes are brought together by the
  fingerprint of their first ``width`` bytes: only ties of the suffix order count,
  so the order itself is never needed. The parse carries the answer back to every
  occurrence.

All steps are keyed aggregations and joins; no trigger, phrase or document has to
fit one task. Texts are identified by 64-bit fingerprints. Null is an empty text.
Equal texts get equal results, so repeated rows need no identity of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxguard.llm import arrays as A
from fluxguard.llm.columns import named, numbered
from fluxguard.session import fresh_path

WIDTH = 200
# Bytes hashed at a trigger; common short phrases of a language are not that long.
GRAM = 48
# Compressed texts are unpacked in slices this much smaller than those of plain text.
PACKED_SHARE = 8

_INDEX_BITS = np.uint64(28)


def _sliding_min(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every run of ``window`` values."""
    n = len(values) - window + 1
    blocks = np.full(-(-len(values) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[window - 1:window - 1 + n])


def parse(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, ...]:
    """Phrases of all texts: text number, first start, number of starts, trigger hash, phrase hash."""
    gram = min(GRAM, width)
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = A.prefix_sums(data)
    grams = A.all_hashes(sums, gram)
    packed = (grams >> _INDEX_BITS << _INDEX_BITS) | np.arange(len(grams), dtype=np.uint64)
    trigger = (_sliding_min(packed, width - gram + 1) & np.uint64((1 << int(_INDEX_BITS)) - 1)).astype(np.int64)
    # A new phrase starts with each trigger and each text; starts whose string leaves its text belong to none.
    fresh = np.ones(len(trigger), bool)
    fresh[1:] = trigger[1:] != trigger[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(fresh)]] = True
    ends = offsets[1:] - width + 1
    fresh[ends[(ends >= 0) & (ends < len(fresh))]] = True
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(trigger)))
    text = np.searchsorted(offsets, first, side="right") - 1
    inside = first + width <= offsets[text + 1]
    first, count, text = first[inside], count[inside], text[inside]
    return (text, first - offsets[text], count, grams[trigger[first]],
            A.span_hashes(sums, first, first + count + width - 1))


def _text_key(texts: pa.Array) -> np.ndarray:
    data, offsets = A.utf8(texts)
    return A.span_hashes(A.prefix_sums(data), offsets[:-1], offsets[1:]).view(np.int64)


def phrases(docs: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """The parse: one row per phrase occurrence, with the fingerprint of its text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "text"):
                number, first, count, trigger, phrase = parse(*A.utf8(batch.column(0)), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_text_key(batch.column(0))[number]), pa.array(first.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))],
                    names=["key", "first", "starts", "trigger", "phrase"])

    return docs.select(F.col(text).alias("text")).where(F.octet_length("text") >= width) \
        .mapInArrow(scan, "key long, first int, starts int, trigger long, phrase long")


def packed(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with each text's fingerprint and its compressed bytes, so that joins move less."""
    fields = [docs.schema[c] for c in keep]
    schema = T.StructType([*fields, T.StructField("_key", T.LongType()), T.StructField("_packed", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1, write_content_size=True).compress
        for whole in batches:
            for batch in A.slices(whole, "_text"):
                texts = pc.fill_null(batch.column("_text"), "").cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), pa.array(_text_key(batch.column("_text"))),
                     pa.array([squeeze(t.as_py()) for t in texts], pa.binary())], names=schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(pack, schema)


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _cut(targets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The bytes of dictionary phrases, taken from one text that holds each."""
    one = texts.withColumn("_n", F.row_number().over(W.partitionBy("_key").orderBy("_key"))).where("_n = 1").drop("_n")
    listed = targets.groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("trigger", "phrase", "loose", "first", "starts", "crowded")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = zstandard.decompress(batch.column("_packed")[i].as_py())
                wanted = batch.column("wanted")[i].values
                parts = [text[a:a + n + width - 1] for a, n in zip(wanted.field("first").to_pylist(), wanted.field("starts").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(wanted), batch.column("_key")[i].as_py()))] + [wanted.field(k) for k in range(6)] + [pa.array(parts, pa.binary())],
                    names=["key", "trigger", "phrase", "loose", "first", "starts", "crowded", "bytes"])
            A.give_back()

    return one.join(listed, "_key").select("_key", "_packed", "wanted").mapInArrow(
        cut, "key long, trigger long, phrase long, loose boolean, first int, starts int, crowded boolean, bytes binary")


def _suffixes(table: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all phrases: fingerprint of each start's string, the phrase's row, the start's number in its phrase."""
    parts = table.column("bytes")
    parts = parts.combine_chunks() if isinstance(parts, pa.ChunkedArray) else parts
    parts = parts.cast(pa.large_binary())
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:parts.offset + len(parts) + 1]
    data = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets, starts = offsets - offsets[0], np.diff(offsets) - width + 1
    at = A.ranges(offsets[:-1], starts)
    return A.all_hashes(A.prefix_sums(data), width)[at], np.repeat(np.arange(len(starts)), starts), at - np.repeat(offsets[:-1], starts)


def _shared_starts(dictionary: DataFrame, phrases_per_group: int, width: int) -> DataFrame:
    """Runs of repeated starts (key, first, starts) inside phrases that occur only once.

    Phrases with one trigger are compared in one group. A crowded trigger, with more
    than ``phrases_per_group`` phrases, is compared start by start over all tasks.
    """
    groups = F.lit(max(1, dictionary.count() // phrases_per_group)).cast("long")

    def match(table: pa.Table) -> pa.Table:
        prints, row, at = _suffixes(table, width)
        _, inverse, counts = np.unique(prints, return_inverse=True, return_counts=True)
        found = (counts[inverse] > 1) & table.column("loose").to_numpy()[row]
        row, at = row[found], at[found]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        head = np.flatnonzero(fresh)
        rows = row[head]
        return pa.table({"key": table.column("key").take(pa.array(rows)),
                         "first": pa.array((table.column("first").to_numpy()[rows] + at[head]).astype(np.int32)),
                         "starts": pa.array(np.diff(np.append(head, len(row))).astype(np.int32))})

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "bytes"):
                prints, row, at = _suffixes(batch, width)
                take = lambda name: batch.column(name).to_numpy(zero_copy_only=False)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints.view(np.int64)), pa.array(take("key")), pa.array((take("first") + at).astype(np.int32)), pa.array(take("loose"))],
                    names=["print", "key", "first", "loose"])

    grouped = dictionary.where("not crowded").groupBy(F.pmod(F.xxhash64("trigger"), groups)).applyInArrow(match, "key long, first int, starts int")
    single = dictionary.where("crowded").mapInArrow(spread, "print long, key long, first int, loose boolean")
    again = single.groupBy("print").count().where("count > 1")
    return grouped.union(single.where("loose").join(again, "print", "left_semi").select("key", "first", F.lit(1).alias("starts")))


def repeated_starts(docs: DataFrame, text: str = "text", width: int = WIDTH, phrases_per_group: int = 4000) -> DataFrame:
    """For each text fingerprint that has any: runs (first, starts) of the starts of repeated strings."""
    parsed = phrases(docs, text, width)
    seen_again = parsed.groupBy("trigger").count().where("count > 1").select("trigger")
    occurrences = _saved(parsed.join(seen_again, "trigger", "left_semi"), "phrases")
    dictionary = occurrences.groupBy("trigger", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "starts")).alias("at"))
    dictionary = _saved(dictionary.select("trigger", "phrase", (F.col("n") == 1).alias("loose"), "at.*"), "dictionary")
    mixed = dictionary.groupBy("trigger").agg(F.count("*").alias("n"), F.max("loose").alias("any")).where("n > 1 and any") \
        .select("trigger", (F.col("n") > phrases_per_group).alias("crowded"))
    inner = _saved(_cut(dictionary.join(mixed, "trigger"), packed(docs, [], text), width), "dictionary-text")
    whole = occurrences.join(dictionary.where("not loose").select("phrase"), "phrase", "left_semi").select("key", "first", "starts")
    return whole.union(_shared_starts(inner, phrases_per_group, width)) \
        .groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("first", "starts")).alias("runs"))


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text", width: int = WIDTH, with_text: bool = False) -> DataFrame:
    """Every document's ``keep`` columns with what is left after all repeated strings are cut out.

    Adds n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of the
    remaining bytes; ``with_text`` adds them as ``kept_text``, where a character
    that was cut in two is left out. All copies of a repeated string are removed.
    """
    spans = repeated_starts(docs, text, width)
    rows, names = numbered(docs, keep, text=text)
    more = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    schema = T.StructType([*rows.schema.fields[:-1], *T._parse_datatype_string(more).fields])

    def left(packed_text: bytes, runs: pa.Scalar) -> tuple[int, int, int, bytes]:
        data = zstandard.decompress(packed_text)
        if not runs.is_valid:
            return len(data), 0, 0, data
        first, starts = (runs.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, first, 1)
        np.add.at(edge, first + starts + width - 1, -1)
        gone = np.cumsum(edge, out=edge)[:-1] > 0
        return len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "_packed", A.SLICE_BYTES // PACKED_SHARE):
                done = [left(t.as_py(), r) for t, r in zip(batch.column("_packed"), batch.column("runs"), strict=True)]
                columns = [pa.array([d[k] for d in done], pa.int64()) for k in range(3)]
                columns.append(pa.array([hashlib.sha256(d[3]).hexdigest() for d in done], pa.string()))
                if with_text:
                    columns.append(pa.array([d[3].decode(errors="ignore") for d in done], pa.string()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns], names=schema.names)

    return named(packed(rows, names).join(spans, "_key", "left").mapInArrow(cut, schema), keep)
