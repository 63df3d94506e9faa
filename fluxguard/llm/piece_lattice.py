"""SentencePiece encoding and decoding on lattices of pieces.

Texts are cut into chunks at places that no piece of the vocabulary crosses: before
a run of spaces and between an ASCII letter and another ASCII character. Each task
encodes every distinct chunk of a few megabytes of text once. Substrings of the
chunks are joined with the piece table by fingerprint; the matches are the edges of
the chunks' lattices, and one array operation takes a step in all lattices at once:

* for a unigram model, Viterbi's algorithm finds the path with the highest score;
* a BPE model defines its result by merges, which no sum of scores reproduces, so the
  best-ranked neighbours are merged along the lattice until none is left.

Nothing is shuffled, so neither frequent words nor long documents gather in a task.
Characters without a piece become the pieces of their UTF-8 bytes. As in the library,
a text gets one leading space that decoding takes away. Null and empty texts have no
pieces. Chunks of more than ``LONGEST`` bytes, such as a text without spaces, are
encoded whole too, but one by one, in time that grows in step with their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fluxguard.llm import arrays as A

# Bytes of the longest chunk that is encoded together with others.
LONGEST = 2000

_SPACE = A.byte_class((0x20, 0x20))
_LETTER = A.byte_class((0x41, 0x5A), (0x61, 0x7A))
_OTHER = A.byte_class((0x00, 0x7F)) & ~_SPACE & ~_LETTER & ~A.byte_class((0x5F, 0x5F))


class Vocabulary(NamedTuple):
    """Pieces with ordinary spaces, their scores, ids and kinds; the id of byte 0; whether results come from merges."""

    pieces: list[str]
    scores: list[float]
    normal: list[bool]
    first_byte: int
    merges: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file with byte fallback."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = type(model.pieces[0])
    pieces = [p.piece.replace("▁", " ") for p in model.pieces]
    found = Vocabulary(pieces, [p.score for p in model.pieces], [p.type == kinds.NORMAL for p in model.pieces],
                       next(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE), model.trainer_spec.model_type == model.trainer_spec.BPE)
    data, offsets = A.utf8(pa.array([p for p, n in zip(pieces, found.normal, strict=True) if n], pa.string()))
    if len(chunk_starts(data, offsets)) != len(offsets) - 1:
        raise ValueError(f"{path}: a piece spans a place where texts are cut")
    return found


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts begin."""
    fresh = np.zeros(len(data) + 1, bool)
    before, here = data[:-1], data[1:]
    fresh[1:-1] = (_SPACE[here] & ~_SPACE[before]) | (_LETTER[here] & _OTHER[before]) | (_OTHER[here] & _LETTER[before])
    fresh[offsets] = True
    return np.flatnonzero(fresh)[:-1]


def _chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with their leading spaces, chunk starts and fingerprints, chunks before each text."""
    data, offsets = A.utf8(texts)
    some = offsets[:-1] < offsets[1:]
    data = np.insert(data, offsets[:-1][some], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(some)])
    if not len(data):
        none = np.zeros(0, np.int64)
        return data, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64)
    starts = chunk_starts(data, offsets)
    prints = A.span_hashes(A.prefix_sums(data), starts, np.append(starts[1:], len(data)))
    return data, starts, prints, np.searchsorted(starts, offsets)


_TOP, _SLOTS = np.uint64(44), np.uint64(1 << 20)


class _Pieces:
    """The piece table as arrays: sorted fingerprints with each piece's id, score and place by score."""

    def __init__(self, vocabulary: Vocabulary):
        ids = np.flatnonzero(vocabulary.normal)
        data, offsets = A.utf8(pa.array([vocabulary.pieces[i] for i in ids], pa.string()))
        prints = A.span_hashes(A.prefix_sums(data), offsets[:-1], offsets[1:])
        order = np.argsort(prints)
        self.prints, self.ids = prints[order], ids[order]
        self.scores = np.array(vocabulary.scores)[self.ids]
        self.places = np.unique(-self.scores, return_inverse=True)[1]
        self.place_of = {vocabulary.pieces[i].encode(): p for i, p in zip(self.ids.tolist(), self.places.tolist(), strict=True)}
        self.longest = int(max(len(vocabulary.pieces[i]) for i in ids))
        # Rows by some bits of the fingerprint; those that share a slot have their own one in the second table.
        self.slots, rows = np.zeros((2, int(_SLOTS)), np.int32), np.arange(len(ids))
        self.slots[0, self.prints >> _TOP] = rows
        rest = rows[self.slots[0, self.prints >> _TOP] != rows]
        self.shift = next(k for k in map(np.uint64, range(40)) if len(np.unique((self.prints[rest] >> k) % _SLOTS)) == len(rest))
        self.slots[1, (self.prints[rest] >> self.shift) % _SLOTS] = rest

    def join(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of the piece with each fingerprint, and whether there is one."""
        at = self.slots[0, prints >> _TOP]
        known = self.prints[at] == prints
        rest = np.flatnonzero(~known)
        at[rest] = self.slots[1, (prints[rest] >> self.shift) % _SLOTS]
        known[rest] = self.prints[at[rest]] == prints[rest]
        return at, known


_NEVER = np.int64(1 << 62)


def _merged(pieces: _Pieces, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Piece starts of all chunks: neighbours merge, best place first and leftmost among equals."""

    def cost(i: np.ndarray) -> np.ndarray:
        out = np.full(len(i), _NEVER)
        pair = np.flatnonzero(i + 1 < len(starts))
        pair = pair[chunk[i[pair]] == chunk[i[pair] + 1]]
        at, known = pieces.join(A.span_hashes(sums, starts[i[pair]], ends[i[pair] + 1]))
        out[pair[known]] = pieces.places[at[known]]
        return out

    done = []
    costs = cost(np.arange(len(starts)))
    while len(starts):
        first = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
        best = np.minimum.reduceat(np.where(costs == _NEVER, _NEVER, costs << 32 | np.arange(len(costs))), first)
        live = best != _NEVER
        left = best[live] & 0xFFFFFFFF
        ends[left] = ends[left + 1]
        stay = np.repeat(live, np.diff(np.append(first, len(starts))))
        done.append(starts[~stay])
        stay[left + 1] = False
        moved = np.cumsum(stay) - 1
        starts, ends, chunk, costs = starts[stay], ends[stay], chunk[stay], costs[stay]
        left = moved[left]
        costs[left] = cost(left)
        before = left[left > 0] - 1
        costs[before] = cost(before)
    return np.sort(np.concatenate([np.zeros(0, np.int64), *done]))


def _best_path(pieces: _Pieces, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Piece starts of all chunks on the paths with the highest sums of scores (Viterbi)."""
    first = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
    size = np.diff(np.append(first, len(starts)))
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    # The state before character k of a chunk stands at its first character + its rank + k.
    base = np.cumsum(size + 1) - size - 1
    score, back = np.zeros(int((size + 1).sum())), np.zeros(int((size + 1).sum()), np.int64)
    unknown = pieces.scores.min() - 10
    for end in range(1, int(size[0]) + 1 if len(size) else 1):
        n = int(np.searchsorted(-size, -end, side="right"))
        best = score[base[:n] + end - 1] + unknown
        come = np.full(n, end - 1)
        for begin in range(end - 1, max(end - pieces.longest, 0) - 1, -1):
            at, known = pieces.join(A.span_hashes(sums, starts[first[:n] + begin], ends[first[:n] + end - 1]))
            way = np.where(known, score[base[:n] + begin] + pieces.scores[at], -np.inf)
            better = way >= best
            best, come = np.where(better, way, best), np.where(better, begin, come)
        score[base[:n] + end], back[base[:n] + end] = best, come
    found, at = [], size.copy()
    while len(first):
        at = back[base + at]
        found.append(starts[first + at])
        first, base, at = first[at > 0], base[at > 0], at[at > 0]
    return np.sort(np.concatenate([np.zeros(0, np.int64), *found]))


def _merged_alone(pieces: _Pieces, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Piece starts of one long chunk, by the same merges as :func:`_merged`, taken from a heap."""
    text, n = data.tobytes(), len(starts)
    begins = [*starts.tolist(), len(text)]
    # Neighbours of each piece by its first character; a piece that was merged into another has none.
    after, before = list(range(1, n + 1)), list(range(-1, n))
    heap: list[tuple[int, int, int]] = []

    def offer(left: int) -> None:
        if left >= 0 and after[left] < n:
            end = after[after[left]]
            place = pieces.place_of.get(text[begins[left]:begins[end]])
            if place is not None:
                heapq.heappush(heap, (place, left, end))

    for i in range(n):
        offer(i)
    while heap:
        _, left, end = heapq.heappop(heap)
        right = after[left]
        if 0 <= right < n and after[right] == end:
            after[left], after[right], before[end] = end, -1, left
            offer(before[left])
            offer(left)
    return starts[np.array(after) >= 0]


def _best_path_alone(pieces: _Pieces, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Piece starts of one long chunk on the path that :func:`_best_path` looks for."""
    sums, n = A.prefix_sums(data), len(starts)
    bounds = np.append(starts, len(data))
    edges = []
    for size in range(1, min(pieces.longest, n) + 1):
        at, known = pieces.join(A.span_hashes(sums, bounds[:-size], bounds[size:]))
        begin = np.flatnonzero(known)
        edges.append((begin + size, begin, pieces.scores[at[begin]]))
    ends, begins, scores = (np.concatenate(e) for e in zip(*edges, strict=True))
    order = np.argsort(ends, kind="stable")
    first = np.searchsorted(ends[order], np.arange(n + 2)).tolist()
    begins, scores = begins[order].tolist(), scores[order].tolist()
    unknown = float(pieces.scores.min() - 10)
    score, back = [0.0] * (n + 1), [0] * (n + 1)
    for end in range(1, n + 1):
        best, come = score[end - 1] + unknown, end - 1
        for k in range(first[end], first[end + 1]):
            way = score[begins[k]] + scores[k]
            if way >= best:
                best, come = way, begins[k]
        score[end], back[end] = best, come
    found, at = [], n
    while at:
        at = back[at]
        found.append(at)
    return starts[found[::-1]]


def encode_chunks(pieces: _Pieces, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all chunks together, and the number of ids before each chunk (n + 1)."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    sums = A.prefix_sums(data)
    search, alone = (_merged, _merged_alone) if vocabulary.merges else (_best_path, _best_path_alone)
    chunk = np.searchsorted(offsets, starts, side="right") - 1
    long = np.diff(offsets) > LONGEST
    short = ~long[chunk]
    found = [np.zeros(0, np.int64)]
    if short.any():
        found.append(search(pieces, sums, starts[short], np.append(starts[1:], len(data))[short], chunk[short]))
    for a, b in zip(offsets[:-1][long].tolist(), offsets[1:][long].tolist(), strict=True):
        found.append(a + alone(pieces, data[a:b], starts[slice(*np.searchsorted(starts, (a, b)))] - a))
    begins = np.sort(np.concatenate(found))
    ends = np.append(begins[1:], len(data))
    at, known = pieces.join(A.span_hashes(sums, begins, ends))
    sizes = np.where(known, 1, ends - begins)
    total = np.concatenate([[0], np.cumsum(sizes)])
    ids = data[A.ranges(begins, sizes)].astype(np.int32) + vocabulary.first_byte
    ids[total[:-1][known]] = pieces.ids[at[known]]
    return ids, total[np.searchsorted(begins, offsets)]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the piece ids of each text; null and empty texts have none."""
    columns = [f"_{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*columns)
    at = columns[docs.columns.index(text)]
    schema = T.StructType([*rows.schema.fields, T.StructField("_ids", T.ArrayType(T.IntegerType()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(vocabulary)
        for whole in batches:
            for batch in A.slices(whole, at):
                data, starts, prints, first = _chunks(batch.column(at))
                _, one, which = np.unique(prints, return_index=True, return_inverse=True)
                lengths = np.append(starts[1:], len(data))[one] - starts[one] if len(one) else one
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
                ids, begins = encode_chunks(pieces, vocabulary, data[A.ranges(starts[one], lengths)], offsets)
                sizes = np.diff(begins)[which]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                lists = pa.ListArray.from_arrays(pa.array(ends[first].astype(np.int32)), pa.array(ids[A.ranges(begins[which], sizes)], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)

    return rows.mapInArrow(scan, schema).toDF(*docs.columns, name)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the piece ids of each row stand for."""
    spelled = [bytes([i - vocabulary.first_byte]) if 0 <= i - vocabulary.first_byte < 256 else p.encode() if n else b""
               for i, (p, n) in enumerate(zip(vocabulary.pieces, vocabulary.normal, strict=True))]
    sizes = np.array([len(s) for s in spelled])
    begins, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(spelled), np.uint8)
    schema = T.StructType([*encoded.schema.fields, T.StructField(name, T.StringType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = []
                for row in batch.column(ids):
                    own = row.values.to_numpy() if row.is_valid else np.zeros(0, int)
                    texts.append(letters[A.ranges(begins[own], sizes[own])].tobytes().decode(errors="replace")[1:])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)
            A.give_back()

    return encoded.mapInArrow(scan, schema)
