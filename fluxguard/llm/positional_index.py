"""Benchmark decontamination with a positional inverted index over the corpus.

The corpus is indexed in segments of a few megabytes of text. A segment row
holds its sorted term fingerprints, the posting list of each (the positions at
which the term stands) and, for every document, the kept columns and its first
position. Segments are stored as a table, so an index is built once and searched
with any number of phrase sets. No term's postings meet in one task, however
frequent the term: each segment intersects its own lists.

A search takes every phrase's terms from the rarest to the most frequent of the
segment, shifts their lists by the terms' offsets and intersects them; with
``slop`` a term may stand that many words off its place.

Words are runs of digits, letters and non-ASCII characters after lower-casing
A-Z. Null and empty texts have no words. Repeated rows are separate documents
and give one result each. Phrases without an id or without words are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxguard.llm import arrays as A
from fluxguard.llm.columns import named, numbered
from fluxguard.session import fresh_path

WORD = A.byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

# Benchmark words sent to the tasks at once; a larger benchmark is searched in several passes.
PHRASE_WORDS = 2_000_000

_PARTS = ("terms", "ends", "positions", "first_word", "hits", "hit_items")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of a text column, and the number of words before each text."""
    data, offsets = A.utf8(texts)
    data = A.LOWER[data]
    starts, ends, words = A.word_spans(data, offsets, WORD)
    return A.span_hashes(A.prefix_sums(data), starts, ends), words


def build_index(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Segments of the positional index of ``docs``, with the ``keep`` columns of every document."""
    kept = T.StructType([docs.schema[c] for c in keep])
    schema = T.StructType([T.StructField("docs", T.ArrayType(kept))] + [T.StructField(p, T.BinaryType()) for p in _PARTS])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "_text"):
                terms, words = _terms(batch.column("_text"))
                order = np.argsort(terms, kind="stable").astype(np.int32)
                distinct, counts = np.unique(terms, return_counts=True)
                rows = pa.StructArray.from_arrays([batch.column(c) for c in keep], names=keep)
                listed = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), rows)
                parts = [distinct, np.cumsum(counts).astype(np.int32), order, words.astype(np.int32), b"", b""]
                yield pa.RecordBatch.from_arrays(
                    [listed] + [pa.array([p if isinstance(p, bytes) else p.tobytes()], pa.binary()) for p in parts],
                    names=["docs", *_PARTS])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(segments, schema)


def store_index(segments: DataFrame) -> DataFrame:
    """Write the index to the shared work folder and read it back."""
    path = fresh_path(segments.sparkSession, "positional-index")
    segments.write.parquet(path)
    return segments.sparkSession.read.parquet(path)


def phrases_of(items: DataFrame, item: str, text: str, window: int) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Windows of ``window`` consecutive item words in passes of bounded size: ids, item of each window, terms.

    An item with fewer words is one window; short windows are padded with term 0.
    Tasks split the items and build the windows; only those of one pass are held here.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "t", A.SLICE_BYTES // window):
                terms, words = _terms(batch.column("t"))
                sizes = np.diff(words)
                counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
                owners = np.repeat(np.arange(len(sizes)), counts)
                padded = np.concatenate([terms, np.zeros(window, np.uint64)])
                found = np.lib.stride_tricks.sliding_window_view(padded, window)[A.ranges(words[:-1], counts)]
                found[np.arange(window) >= sizes[owners][:, None]] = 0
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column("i").to_pylist()], pa.list_(pa.string())),
                         pa.array([owners.astype(np.int64).tobytes()], pa.binary()), pa.array([found.tobytes()], pa.binary())],
                        names=["ids", "owners", "windows"])

    ids: list[str] = []
    owners: list[np.ndarray] = []
    windows: list[np.ndarray] = []
    texts = items.select(F.col(item).cast("string").alias("i"), F.col(text).alias("t")).where("i is not null and t is not null").distinct()
    for row in texts.mapInArrow(cut, "ids array<string>, owners binary, windows binary").toLocalIterator():
        owners.append(np.frombuffer(row.owners, np.int64) + len(ids))
        windows.append(np.frombuffer(row.windows, np.uint64).reshape(-1, window))
        ids += row.ids
        if sum(w.size for w in windows) >= PHRASE_WORDS:
            yield ids, np.concatenate(owners), np.concatenate(windows)
            ids, owners, windows = [], [], []
    if ids:
        yield ids, np.concatenate(owners), np.concatenate(windows)


def _near(positions: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Which wanted positions have a posting at most ``slop`` away."""
    at = np.searchsorted(positions, wanted - slop)
    return (at < len(positions)) & (positions[np.minimum(at, len(positions) - 1)] <= wanted + slop)


def search(segments: DataFrame, ids: list[str], owners: np.ndarray, windows: np.ndarray, slop: int = 0) -> DataFrame:
    """Add the occurrences of the windows to each segment's ``hits`` (first word, words) and ``hit_items``."""
    sent = segments.sparkSession.sparkContext.broadcast((ids, owners, windows, (windows != 0).sum(axis=1)))

    def occurrences(terms, ends, positions, first_word):
        _, owner, rows, sizes = sent.value
        at = np.minimum(np.searchsorted(terms, rows), max(len(terms) - 1, 0))
        known = (terms[at] == rows) | (rows == 0) if len(terms) else np.zeros(rows.shape, bool)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        for k in np.flatnonzero(known.all(axis=1)):
            size = int(sizes[k])
            lists = at[k, :size]
            rarest = np.argsort(ends[lists] - begins[lists], kind="stable")
            anchor = lists[rarest[0]]
            found = positions[begins[anchor]:ends[anchor]].astype(np.int64) - rarest[0]
            for i in rarest[1:]:
                if not len(found):
                    break
                found = found[_near(positions[begins[lists[i]]:ends[lists[i]]], found + i, slop)]
            if len(found):
                doc = np.searchsorted(first_word, found, side="right") - 1
                whole = (found >= 0) & (found + size <= first_word[np.minimum(doc + 1, len(first_word) - 1)])
                for p in found[whole].tolist():
                    yield p, size, int(owner[k])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(whole.num_rows):
                batch = whole.slice(i, 1)
                raw = {p: batch.column(p)[0].as_py() for p in _PARTS}
                found = list(occurrences(np.frombuffer(raw["terms"], np.uint64), *(np.frombuffer(raw[p], np.int32) for p in ("ends", "positions", "first_word"))))
                hits = np.array([(p, n) for p, n, _ in found], np.int64).tobytes()
                names = "".join(f"{sent.value[0][o]}\n" for _, _, o in found).encode()
                more = {"hits": raw["hits"] + hits, "hit_items": raw["hit_items"] + names}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([more[c]], pa.binary()) if c in more else batch.column(c) for c in batch.schema.names],
                    names=batch.schema.names)

    return segments.mapInArrow(scan, segments.schema)


def summarise(segments: DataFrame, share: int = 20) -> DataFrame:
    """One row per document: kept columns, word and hit counts, items found, contaminated or not.

    A document is contaminated when at least one in ``share`` of its words lies
    inside an occurrence.
    """
    kept = segments.schema["docs"].dataType.elementType
    schema = T.StructType([*kept.fields, *T._parse_datatype_string(
        "n_words long, n_hit long, n_items long, items array<string>, items_sha256 string, contaminated boolean").fields])

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(whole.num_rows):
                first = np.frombuffer(whole.column("first_word")[i].as_py(), np.int32).astype(np.int64)
                hits = np.frombuffer(whole.column("hits")[i].as_py(), np.int64).reshape(-1, 2)
                names = whole.column("hit_items")[i].as_py().decode().split("\n")[:-1]
                edge = np.zeros(first[-1] + 1, np.int64)
                np.add.at(edge, hits[:, 0], 1)
                np.add.at(edge, hits.sum(axis=1), -1)
                covered = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:-1] > 0)])
                n_hit = covered[first[1:]] - covered[first[:-1]]
                items: list[set[str]] = [set() for _ in n_hit]
                for d, name in zip(np.searchsorted(first, hits[:, 0], side="right") - 1, names, strict=True):
                    items[d].add(name)
                n_words, listed = np.diff(first), [sorted(x) for x in items]
                rows = whole.column("docs")[i].values
                yield pa.RecordBatch.from_arrays(
                    [rows.field(f.name) for f in kept.fields] + [
                        pa.array(n_words), pa.array(n_hit), pa.array([len(x) for x in listed], pa.int64()),
                        pa.array(listed, pa.list_(pa.string())),
                        pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in listed]),
                        pa.array((n_hit > 0) & (share * n_hit >= n_words))],
                    names=schema.names)

    return segments.mapInArrow(per_document, schema)


def find_contamination(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 13, slop: int = 0, share: int = 20) -> DataFrame:
    """Judge every document of ``docs`` by the benchmark passages that it repeats.

    ``keep`` names the columns to return beside the findings of :func:`summarise`.
    Item ids must not hold line breaks.
    """
    rows, names = numbered(docs, keep, text=text)
    segments = store_index(build_index(rows, names))
    for ids, owners, windows in phrases_of(items, item, item_text, window):
        segments = search(segments, ids, owners, windows, slop)
    return named(summarise(segments, share), keep)
