"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Packing is planned on the histogram of piece lengths, never on the documents: there
are at most as many lengths as a sequence has places, so the plan is small however
large the corpus is. Longest first, each length goes into the open sequences with the
least free space that still holds it; sequences with equal free space are handled as
one run. The plan says for each length which ranks go to which sequences and offsets.
Documents then take their places by rank within their length.

A document's tokens end with one end mark. Only a document longer than a sequence is
cut; its first piece may be shorter, all others fill a sequence. Null and empty texts
are the end mark alone. Repeated rows are packed once each, an empty table gives an
empty result, and a null id stays null. Other columns of the documents are not read.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxguard.llm import arrays as A
from fluxguard.llm.components import saved
from fluxguard.operators.joins import bounded_broadcast

CAPACITY = 2048
END_MARK = 0
# Encoded chunks that a worker remembers, and bytes that it encodes at once.
REMEMBERED = 1_000_000
BLOCK = 1_000_000


class Encoder:
    """A byte-level tokenizer that encodes each chunk of text once and remembers its tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        # In a byte-level vocabulary, each character stands for one byte.
        self.bytes = np.array([len(self.tokenizer.id_to_token(k)) for k in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.prints, self.begin, self.length, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, prints: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, joinable: np.ndarray) -> None:
        """Encode the chunks [start, end) that are not known yet. Joinable ones are encoded as one text, then told apart by their bytes."""
        if len(self.prints) > REMEMBERED:
            self._forget()
        new = np.ones(len(prints), bool)
        if len(self.prints):
            new = self.prints[np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)] != prints
        joined, single = np.flatnonzero(new & joinable), np.flatnonzero(new & ~joinable)
        length = (ends - starts)[joined]
        ids = np.array(self._encode([data[A.ranges(starts[joined], length)].tobytes().decode()])[0], np.int32)
        last = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(length), "left") + 1
        alone = self._encode([data[starts[k]:ends[k]].tobytes().decode() for k in single.tolist()])
        sizes = np.concatenate([np.diff(last, prepend=0), np.fromiter(map(len, alone), np.int64, len(alone))])
        begin = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids, np.fromiter(itertools.chain.from_iterable(alone), np.int32)])
        prints = np.concatenate([self.prints, prints[joined], prints[single]])
        order = np.argsort(prints, kind="stable")
        self.prints, self.begin, self.length = prints[order], np.append(self.begin, begin)[order], np.append(self.length, sizes)[order]

    def tokens(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of known chunks in one array, and how many each chunk has."""
        at = np.searchsorted(self.prints, prints)
        return self.ids[A.ranges(self.begin[at], self.length[at])], self.length[at]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def token_ids(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and the number of tokens of each text.

    Texts are cut before white space that follows a visible character, where no token of
    the tokenizer reaches across.
    """
    encoder = _encoder(definition)
    data, offsets = A.utf8(texts)
    space = (data == 0x20) | (data == 0x0A)
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & visible[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data)).astype(np.int64)
    found, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        low, first, last = starts[at], starts[at:to], ends[at:to]
        prints = A.span_hashes(A.prefix_sums(data[low:last[-1]]), first - low, last - low)
        distinct, one = np.unique(prints, return_index=True)
        first, last = first[one], last[one]
        encoder.learn(distinct, data, first, last, space[first] & visible[last - 1])
        ids, length = encoder.tokens(prints)
        found.append(ids)
        sizes.append(length)
        at = to
    before = np.append(0, np.cumsum(np.concatenate(sizes)))
    return np.concatenate(found), np.diff(before[np.searchsorted(starts, offsets)])


def cut_pieces(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For documents of so many tokens: the document, number, start and length of each piece."""
    pieces = -(-tokens // capacity)
    doc = np.repeat(np.arange(len(tokens)), pieces)
    number = A.ranges(np.zeros(len(tokens), np.int64), pieces)
    first = (tokens - 1) % capacity + 1
    start = np.where(number > 0, first[doc] + (number - 1) * capacity, 0)
    return doc, number, start, np.where(number > 0, capacity, first[doc])


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, ranks, first sequence, offset): where the pieces of each length go.

    ``histogram`` has the number of pieces of each length. Piece ``first rank + i`` of
    its length lies at ``offset`` of the sequence ``first sequence + i``.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free places: runs (first sequence, sequences)
    slots, made = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        for free in [*sorted(f for f in open_runs if f >= length), capacity]:
            fit = free // length
            while left and (open_runs[free] or free == capacity):
                first, many = open_runs[free].pop() if free < capacity else (made, max(1, left // fit))
                # Best fit fills a sequence before it begins the next one of the run.
                whole = min(many, left // fit)
                taken, each = (whole, fit) if whole else (1, left)
                for k in range(each):
                    slots.append((length, rank, taken, first, capacity - free + k * length))
                    rank += taken
                left -= taken * each
                if free > each * length:
                    open_runs[free - each * length].append((first, taken))
                if free == capacity:
                    made += taken
                elif many > taken:
                    open_runs[free].append((first + taken, many - taken))
            if not left:
                break
    return np.array(slots, np.int64).reshape(-1, 5)


def _pieces(docs: DataFrame, doc_id: str, text: str, definition: str, capacity: int) -> DataFrame:
    """The pieces of all documents. ``place`` counts pieces of one length within the task that cut them, ``part``."""
    id_type = docs.schema[doc_id].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids", "part", "place"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for batch in A.slices(whole, "text"):
                ids, sizes = token_ids(batch.column("text"), definition)
                tokens = sizes + 1
                marked = np.full(len(ids) + len(sizes), END_MARK, np.int32)
                marked[A.ranges(np.cumsum(tokens) - tokens, sizes)] = ids
                doc, number, start, length = cut_pieces(tokens, capacity)
                order = np.argsort(length, kind="stable")
                times = np.bincount(length, minlength=capacity + 1)
                place = np.empty(len(length), np.int64)
                place[order] = A.ranges(seen[times > 0], times[times > 0])
                seen += times
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(marked))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), lists,
                     pa.array(np.full(len(doc), part, np.int32)), pa.array(place)], names=names)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        scan, f"id {id_type}, piece int, start long, length long, ids array<int>, part int, place long")


def pack(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Rows (``doc_id``, piece, start, length, ids, sequence_id, offset): every piece with its tokens and its place.

    ``definition`` is the JSON text of a byte-level tokenizer of the tokenizers library
    that splits words before white space. The pieces of a sequence lie in it without gaps from offset 0.
    """
    pieces = saved(_pieces(docs, doc_id, text, definition, capacity), "pieces")
    counts = saved(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    keys = plan[:, 0] * (1 << 48) + plan[:, 1]
    order = np.argsort(keys)
    sent = docs.sparkSession.sparkContext.broadcast((keys[order], plan[order]))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, plan = sent.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        _, first, _, sequence, offset = plan[np.searchsorted(keys, length * (1 << 48) + rank, "right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + rank - first), pa.array(offset)], names=["sequence_id", "offset"])

    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(bounded_broadcast(ranks), ["part", "length"]).withColumn("_slot", slot("length", F.col("before") + F.col("place")))
    return placed.select(F.col("id").alias(doc_id), "piece", "start", "length", "ids", "_slot.sequence_id", "_slot.offset")


@F.arrow_udf(T.LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of token ids as little-endian 32-bit numbers."""
    values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in itertools.pairwise(offsets.tolist())], pa.int64())
