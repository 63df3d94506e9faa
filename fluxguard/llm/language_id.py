"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords (runs of three and four
bytes, with everything but letters and non-ASCII bytes read as a space), followed
by a linear softmax. The model is trained by stochastic gradient descent on a
bounded sample of labelled rows. Its scores are calibrated by a temperature on rows
kept apart, and a text is rejected when its score is nearer to that of a text
without any evidence than to the lowest score among those rows.

A related but unlearned language can score high, as one of the known languages is
always the nearest. Its subwords say less for that language, though, so a text is
also rejected when the evidence per letter is far below that of the rows kept apart in
the same language, cut to about its length.

For prediction the embeddings and the softmax weights are one table, so a text
costs one lookup per subword whatever the embedding's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxguard.llm import arrays as A
from fluxguard.llm.sampling import held_out, stratified

# Labelled rows of each language that the model learns from.
ROWS_PER_LANGUAGE = 1200
BUCKETS = 1 << 15
DIMENSIONS = 16
# Subwords of a text that one training step looks at.
STEP_SUBWORDS = 120
# Bytes whose subwords are scored at once (a longer text is scored alone).
SCORED_BYTES = 100_000

# Texts that a limit of evidence rests on, and the limit's share of their median.
LEAST_TEXTS = 30
SHARE = 0.4

UNKNOWN = "und"

_LETTERS = np.where(A.byte_class((0x61, 0x7A), (0x80, 0xFF))[A.LOWER], A.LOWER, 32).astype(np.uint32)


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the subword of three, and of four, bytes that starts at each byte (spaces past the end)."""
    x = np.concatenate([_LETTERS[data], np.full(3, 32, np.uint32)])
    return _buckets(x[:-3], x[1:-2], x[2:-1], x[3:])


def _buckets(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords abc and abcd."""
    three = (a << np.uint32(16)) ^ (b << np.uint32(8)) ^ c
    four = (three * np.uint32(0x01000193)) ^ (d * np.uint32(0x9E3779B1))
    shift = np.uint32(32 - 15)
    return (three * np.uint32(0x9E3779B1)) >> shift, (four * np.uint32(0x85EBCA6B)) >> shift


def some_subwords(texts: list[np.ndarray], places: np.ndarray) -> np.ndarray:
    """Buckets at a row of places for each text, counted over its subwords of three bytes and then those of four."""
    size = np.array([len(t) for t in texts])[:, None]
    at = places % size
    reach = np.arange(4)[:, None]
    near = np.array([t[np.minimum(p + reach, len(t) - 1)] for t, p in zip(texts, at, strict=True)])
    three, four = _buckets(*(np.where(at + k < size, _LETTERS[near[:, k]], np.uint32(32)) for k in range(4)))
    return np.where(places < size, three, four)


def letter_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Letter bytes of each text, at least 1."""
    total = np.concatenate([[0], np.cumsum(_LETTERS[data] != 32)])
    return np.maximum(np.diff(total[offsets]), 1)


class Model(NamedTuple):
    """Languages, the score of each subword bucket for each of them, the lowest accepted score and evidence.

    ``evidence`` has a row for texts of at least 1, 2, 4 ... letters and a column for each language.
    """

    languages: list[str]
    table: np.ndarray
    least: float
    evidence: np.ndarray

    def unlike(self, scores: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts, by their mean scores, have too little evidence in their letters for their best language."""
        letters = letter_counts(data, offsets)
        row = np.minimum(np.log2(letters).astype(int), len(self.evidence) - 1)
        return scores.max(axis=1) * np.diff(offsets) / letters < self.evidence[row, scores.argmax(axis=1)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def mean_scores(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean of the table's rows over all subwords of each text; zeros for an empty one."""
    out = np.zeros((len(offsets) - 1, table.shape[1]))
    some = np.flatnonzero(offsets[:-1] < offsets[1:])
    begin, end = offsets[some], offsets[some + 1]
    first = 0
    while first < len(some):
        last = max(first + 1, np.searchsorted(end, begin[first] + SCORED_BYTES, "right"))
        start, stop = begin[first], end[last - 1]
        # A subword reaches three bytes beyond its start.
        three, four = (b[:stop - start] for b in subwords(data[start:stop + 3]))
        lengths = (end - begin)[first:last, None]
        out[some[first:last]] = np.add.reduceat(table[three] + table[four], begin[first:last] - start, axis=0) / (2 * lengths)
        first = last
    return out


def least_evidence(table: np.ndarray, texts: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Lowest accepted score per letter by length and language, from texts cut to each length.

    It is a ``SHARE`` of the median, so single odd texts do not move it. Where few texts are so long, the limit of shorter ones holds.
    """
    rows = [np.full(table.shape[1], -np.inf)]
    for power in range(1, 13):
        rows.append(rows[-1].copy())
        for language in range(table.shape[1]):
            cut = [t[:1 << power] for t, w in zip(texts, wanted, strict=True) if w == language and len(t) >= 1 << power]
            if len(cut) >= LEAST_TEXTS:
                data, offsets = np.concatenate(cut), np.arange(len(cut) + 1) << power
                rows[-1][language] = SHARE * np.median(mean_scores(table, data, offsets)[:, language] * (1 << power) / letter_counts(data, offsets))
    return np.array(rows)


def train(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 8.0, seed: int = 3) -> Model:
    """Fit a model to labelled texts; every fifth one only calibrates it."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    encoded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    order = rng.permutation(len(texts))
    apart, learn = order[::5], np.delete(order, np.s_[::5]) if len(order) > 4 else order
    embedding = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, len(languages)))
    steps, done = epochs * -(-len(learn) // 32), 0
    for _ in range(epochs):
        learn = rng.permutation(learn)
        for start in range(0, len(learn), 32):
            chosen = learn[start:start + 32]
            # Few subwords at a time, so that short texts are judged as well as long ones.
            seen = some_subwords([encoded[i] for i in chosen], np.array([rng.choice(2 * len(encoded[i]), STEP_SUBWORDS) for i in chosen]))
            mean = embedding[seen].mean(axis=1)
            error = _softmax(mean @ weights)
            error[np.arange(len(chosen)), wanted[chosen]] -= 1
            pace = rate * (1 - done / steps) / len(chosen)
            back = error @ weights.T
            weights -= pace * mean.T @ error
            np.add.at(embedding, seen, -pace * back[:, None, :] / 4)
            done += 1
    table = embedding @ weights
    table -= table.mean(axis=0)
    joined = np.concatenate([encoded[i] for i in apart])
    raw = mean_scores(table, joined, np.concatenate([[0], np.cumsum([len(encoded[i]) for i in apart])]))
    rows = np.arange(len(apart))
    heat = min(np.geomspace(0.1, 10, 41), key=lambda h: -np.log(_softmax(raw * h)[rows, wanted[apart]] + 1e-12).mean())
    lowest = _softmax(raw * heat).max(axis=1).min()
    table = (table * heat).astype(np.float32)
    return Model(languages, table, float((lowest + 1 / len(languages)) / 2), least_evidence(table, [encoded[i] for i in apart], wanted[apart]))


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "lang", rows: int = ROWS_PER_LANGUAGE) -> Model | None:
    """Train on about ``rows`` labelled texts of each language that are not held out; None without any."""
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).alias("lang")) \
        .where(~held_out("id") & F.col("id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = stratified(labelled, "lang", "id", rows).orderBy("id", "text").collect()
    return train([r.text for r in found], [r.lang for r in found]) if found else None


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and rejected.

    A null text, or one without letters, is ``und`` with score 0 and rejected; so is
    every text when there is no model.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    at = names[docs.columns.index(text)]
    schema = T.StructType([*rows.schema.fields, *T._parse_datatype_string("lang_pred string, score double, rejected boolean").fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, at):
                spoken = batch.column("_letters").to_numpy(zero_copy_only=False)
                if model is None:
                    best, score, rejected = [UNKNOWN] * len(spoken), np.zeros(len(spoken)), np.ones(len(spoken), bool)
                else:
                    data, offsets = A.utf8(batch.column(at))
                    scores = mean_scores(model.table, data, offsets)
                    chance = _softmax(scores)
                    best = [model.languages[k] if s else UNKNOWN for k, s in zip(chance.argmax(axis=1), spoken, strict=True)]
                    score = np.where(spoken, chance.max(axis=1), 0.0)
                    rejected = (score < model.least) | model.unlike(scores, data, offsets)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(rejected)], names=schema.names)

    letters = F.coalesce(F.col(at).rlike(r"\p{L}"), F.lit(False))
    return rows.withColumn("_letters", letters).mapInArrow(scan, schema).toDF(*docs.columns, "lang_pred", "score", "rejected")
