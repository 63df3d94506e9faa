"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. A line's evidence is how its characters and
words are made up, together with the same figures of the lines before and after it;
the chain's transition weights carry agreement along the document. The field is
trained on documents with a quality mark, each line taking its document's mark.
A document's score is the mean of its lines' forward-backward marginals of being
good, weighted by their lengths.

An empty or null text is one empty line.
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
from fluxguard.llm.columns import named, numbered
from fluxguard.llm.sampling import held_out, stratified

# Marked rows of each quality that the field learns from.
ROWS_PER_MARK = 1500

_KINDS = [A.byte_class((0x41, 0x5A)), A.byte_class((0x61, 0x7A)), A.byte_class((0x80, 0xFF)), A.byte_class((0x30, 0x39)),
          A.byte_class((0x20, 0x20), (0x09, 0x09)), A.byte_class((0x2C, 0x2C), (0x2E, 0x2E), (0x3B, 0x3B), (0x3A, 0x3A)),
          A.byte_class((0x21, 0x21), (0x3F, 0x3F)), A.byte_class((0x7C, 0x7C)),
          A.byte_class((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7F), (0x00, 0x08))]
_WORD = ~A.byte_class((0x20, 0x20), (0x09, 0x0D))
_OWN = len(_KINDS) + 5


def line_figures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Figures of every line (lines, 3 x own + 2), the lines' lengths, and the lines before each text (n + 1)."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A break at the end of a text opens no further line.
    first_of_text = np.concatenate([[0], np.cumsum(np.diff(np.searchsorted(breaks, offsets)) + 1)])
    ends = np.append(starts[1:], len(data))
    ends[first_of_text[1:] - 1] = offsets[1:]
    length = ends - starts
    own = np.zeros((len(starts), _OWN))
    for k, kind in enumerate(_KINDS):
        total = np.concatenate([[0], np.cumsum(kind[data])])
        own[:, k] = (total[ends] - total[starts]) / np.maximum(length, 1)
    w_starts, w_ends, _ = A.word_spans(data, offsets, _WORD)
    prints = A.span_hashes(A.prefix_sums(data), w_starts, w_ends)
    first = np.searchsorted(w_starts, np.append(starts, len(data)))
    words = np.diff(first)
    again = np.zeros(len(prints) + 1)
    again[1:-1] = prints[1:] == prints[:-1] if len(prints) else 0
    twice = np.concatenate([[0], np.cumsum(again[:len(prints)])])
    size = np.concatenate([[0], np.cumsum(w_ends - w_starts)])
    own[:, -5] = (twice[first[1:]] - twice[first[:-1]]) / np.maximum(words, 1)
    own[:, -4] = (size[first[1:]] - size[first[:-1]]) / np.maximum(words, 1) / 10
    own[:, -3] = np.log1p(words) / 5
    own[:, -2] = words == 0
    own[:, -1] = 1
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first_of_text[:-1]] = 0
    after[first_of_text[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1), length, first_of_text


class Field(NamedTuple):
    """Weights of the figures for the label good, and log weights of label pairs (bad and good)."""

    weights: np.ndarray
    pairs: np.ndarray


def _by_step(first: np.ndarray) -> list[np.ndarray]:
    """The lines at place 0, 1, ... of all documents, longer documents first."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begins, length = first[:-1][order], length[order]
    live = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    return [begins[:n] + t for t, n in enumerate(live)]


def marginals(field: Field, figures: np.ndarray, first: np.ndarray, pair_counts: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good given its whole document; the expected number of each label pair."""
    good = 1 / (1 + np.exp(-np.clip(figures @ field.weights, -30, 30)))
    node = np.stack([1 - good, good], axis=1)
    pair = np.exp(field.pairs)
    steps = _by_step(first)
    ahead, back = node.copy(), np.ones_like(node)
    for t, here in enumerate(steps):
        if t:
            ahead[here] = (ahead[here - 1] @ pair) * node[here]
        ahead[here] /= ahead[here].sum(axis=1, keepdims=True)
    for here in reversed(steps[1:]):
        back[here - 1] = (back[here] * node[here]) @ pair.T
        back[here - 1] /= back[here - 1].sum(axis=1, keepdims=True)
    both = ahead * back
    expected = np.zeros((2, 2))
    if pair_counts and len(steps) > 1:
        here = np.concatenate(steps[1:])
        joint = ahead[here - 1][:, :, None] * pair * (node[here] * back[here])[:, None, :]
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return both[:, 1] / both.sum(axis=1), expected


def scores(field: Field, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length-weighted mean marginal of each text."""
    if len(offsets) < 2:
        return np.zeros(0)
    figures, length, first = line_figures(data, offsets)
    weight = length + 1.0
    chance, _ = marginals(field, figures, first)
    return np.add.reduceat(chance * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def train(texts: list[str], marks: list[int], steps: int = 400, seed: int = 4) -> Field:
    """Fit the field by Adam on the likelihood of the marked label sequences."""
    rng = np.random.default_rng(seed)
    parts = []
    for t in texts:
        encoded = np.frombuffer(t.encode(), np.uint8)
        parts.append(line_figures(encoded, np.array([0, len(encoded)]))[0])
    wanted = np.array(marks, float)
    value = np.zeros(parts[0].shape[1] + 4)
    speed, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        chosen = rng.choice(len(parts), min(64, len(parts)), replace=False)
        figures = np.concatenate([parts[i] for i in chosen])
        length = np.array([len(parts[i]) for i in chosen])
        first = np.concatenate([[0], np.cumsum(length)])
        chance, expected = marginals(Field(value[:-4], value[-4:].reshape(2, 2)), figures, first, True)
        # Long documents count as one document, not as many lines.
        share = np.repeat(1 / length, length)
        slope = ((chance - np.repeat(wanted[chosen], length)) * share) @ figures / len(chosen)
        seen = np.diag([((1 - wanted[chosen]) * (length - 1)).sum(), (wanted[chosen] * (length - 1)).sum()])
        slope = np.concatenate([slope, ((expected - seen) / max(length.sum(), 1)).ravel()]) + 1e-4 * value
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        value = value - 0.1 * (1 - step / (steps + 1)) * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        value[-4:] = np.clip(value[-4:], -2, 2)
    return Field(value[:-4], value[-4:].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", mark: str = "quality", rows: int = ROWS_PER_MARK) -> Field | None:
    """Train on about ``rows`` documents of each mark (1 good, 0 bad) that are not held out; None without any."""
    marked = labels.select(F.col(doc_id).alias("id"), F.col(mark).alias("mark")).where(F.col("mark").isin(0, 1) & F.col("id").isNotNull())
    chosen = stratified(marked.where(~held_out("id")).distinct(), "mark", "id", rows)
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null") \
        .join(F.broadcast(chosen), "id").orderBy("id", "mark", "text").collect()
    return train([r.text for r in found], [r.mark for r in found]) if found else None


def judge(docs: DataFrame, field: Field | None, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with score (0 to 1, higher is better) and predicted (1 good, 0 bad).

    Without a field every document scores 0.5.
    """
    rows, names = numbered(docs, keep, _text=text)
    schema = T.StructType([*rows.schema.fields[:-1], *T._parse_datatype_string("score double, predicted int").fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "_text"):
                score = np.full(batch.num_rows, 0.5) if field is None else scores(field, *A.utf8(batch.column("_text")))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=schema.names)

    return named(rows.mapInArrow(scan, schema), keep)
