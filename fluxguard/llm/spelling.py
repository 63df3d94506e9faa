"""Groups of spelling variants: words one edit apart, led by the most frequent one.

One inserted, deleted or replaced letter changes the letter counts of a word by one or
two. So the words near a given one lie in a small box around its letter-count vector.
A k-d tree over the vectors cuts all words into cells for the tasks; each word is sent
to the cells that its box touches. Within a cell, a deeper tree narrows the candidates,
and comparing the letters in order decides. Words of equal length and words of one
letter less are searched apart, so each pair of lengths has its own direction to look in.

Letters are A-Z, a-z and U+00C0 to U+00FF. Null and empty texts have no words, repeated
rows count again, an empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxguard.llm.components import saved

RUN = "([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Dimension of each letter: a-z have their own, the others share six.
DIMENSIONS = 32
DIMENSION = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])

# Words in one cell, rows that the tree of all cells is fitted on (any tree gives the same result), and words in a leaf within a cell.
CELL, SAMPLE, LEAF = 100_000, 200_000, 64
# Letters compared at once.
COMPARED = 8_000_000

Tree = int | tuple[int, int, "Tree", "Tree"]


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has the letters of each dimension; more than 100 count as 100."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(row * DIMENSIONS + DIMENSION[letters], minlength=len(words) * DIMENSIONS)
    return np.minimum(counts, 100).astype(np.int8).reshape(-1, DIMENSIONS)


def grow(vectors: np.ndarray, leaf: int) -> tuple[Tree, list[np.ndarray]]:
    """A k-d tree with about ``leaf`` vectors or fewer in each leaf, and the vectors in each leaf."""
    leaves: list[np.ndarray] = []

    def split(rows: np.ndarray) -> Tree:
        if len(rows) > leaf:
            some = vectors[rows[::max(1, len(rows) // 1000)]]
            if not np.ptp(some, axis=0).any():
                some = vectors[rows]
            d = int(some.var(axis=0).argmax())
            t = min(int(np.median(some[:, d])), int(some[:, d].max()) - 1)
            below = vectors[rows, d] <= t
            if 0 < below.sum() < len(rows):
                return d, t, split(rows[below]), split(rows[~below])
        leaves.append(rows)
        return len(leaves) - 1

    return split(np.arange(len(vectors))), leaves


def reach(tree: Tree, vectors: np.ndarray, fewer: int, more: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the vectors that reach its box by taking away ``fewer`` letters and adding ``more`` at most."""

    def visit(node: Tree, rows: np.ndarray, less: np.ndarray, extra: np.ndarray, low: dict[int, int], high: dict[int, int]):
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows
            return
        d, t, below, above = node
        v = vectors[rows, d].astype(np.int64)
        down = less + np.maximum(v - t, 0) - np.maximum(v - high.get(d, 127), 0)
        up = extra + np.maximum(t + 1 - v, 0) - np.maximum(low.get(d, 0) - v, 0)
        a, b = down <= fewer, up <= more
        yield from visit(below, rows[a], down[a], extra[a], low, high | {d: t})
        yield from visit(above, rows[b], less[b], up[b], low | {d: t + 1}, high)

    none = np.zeros(len(vectors), np.int64)
    yield from visit(tree, np.arange(len(vectors)), none, none, {}, {})


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether each pair of words, given as rows of letters, differs by exactly one edit."""
    n = shorter.shape[1]
    if longer.shape[1] == n:
        return (longer != shorter).sum(axis=1) == 1
    same = np.ones((len(shorter), n + 1), bool)
    same[:, :n] = longer[:, :n] == shorter
    same[:, n] = False
    prefix = same.argmin(axis=1)
    same[:, :n] = (longer[:, 1:] == shorter)[:, ::-1]
    return prefix + same.argmin(axis=1) >= n


def near_pairs(points: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All (query, point) one edit apart. Points have one length, and queries have the same or one letter more."""
    size, length = len(points[0]), len(queries[0])
    at, vectors = letter_counts(points), letter_counts(queries)
    tree, leaves = grow(at, LEAF)
    # One bit per dimension: whether its count is odd. One edit changes two of them at most.
    weights = np.uint32(1) << np.arange(DIMENSIONS, dtype=np.uint32)
    odd, ask = ((v & 1).astype(np.uint32) @ weights for v in (at, vectors))
    p_letters, q_letters = (np.frombuffer("".join(w).encode("latin-1"), np.uint8).reshape(len(w), n) for w, n in ((points, size), (queries, length)))
    found: list[np.ndarray] = []
    held: list[np.ndarray] = []
    many = 0

    def decide() -> None:
        nonlocal held, many
        if held:
            q, p = np.concatenate(held, axis=1)
            step = max(1, COMPARED // length)
            for k in range(0, len(q), step):
                fit = one_edit(q_letters[q[k:k + step]], p_letters[p[k:k + step]])
                found.append(np.stack([q[k:k + step][fit], p[k:k + step][fit]]))
        held, many = [], 0

    for leaf, rows in reach(tree, vectors, 1, int(size == length)):
        inside = leaves[leaf]
        for k in range(0, len(rows), step := max(1, COMPARED // len(inside))):
            q, p = np.nonzero(np.bitwise_count(ask[rows[k:k + step], None] ^ odd[inside][None, :]) <= 2)
            held.append(np.stack([rows[k:k + step][q], inside[p]]))
            many += len(q)
            if many * length > COMPARED:
                decide()
    decide()
    q, p = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return q, p


def _best(word: np.ndarray, near: np.ndarray, words: list[str], others: list[str], times: np.ndarray) -> pa.Table:
    """For each word with near ones: how many, and the most frequent of them (the first in order, if several)."""
    order = np.empty(len(others), np.int64)
    order[np.argsort(np.array(others, dtype=object), kind="stable")] = np.arange(len(others))
    by = np.lexsort((order[near], -times[near], word))
    distinct, first, count = np.unique(word[by], return_index=True, return_counts=True)
    best = near[by[first]]
    return pa.table({"word": pa.array([words[k] for k in distinct.tolist()], pa.string()), "n_near": pa.array(count, pa.int64()),
                     "best_n": pa.array(times[best], pa.int64()), "best": pa.array([others[k] for k in best.tolist()], pa.string())})


def _search(cell: pa.Table) -> pa.Table:
    """The near words found in one cell, for the words that ask and, where lengths differ, also for those found."""
    asks = cell.column("asks").to_numpy()
    (points, n_points), (queries, n_queries) = (
        (t.column("word").to_pylist(), t.column("n").to_numpy()) for t in (cell.filter(pa.array(~asks)), cell.filter(pa.array(asks))))
    tables = [_best(np.zeros(0, np.int64), np.zeros(0, np.int64), [], [], np.zeros(0, np.int64))]
    for length in {len(points[0]), len(points[0]) + 1} if points else ():
        chosen = [k for k, w in enumerate(queries) if len(w) == length]
        if chosen:
            asked = [queries[k] for k in chosen]
            q, p = near_pairs(points, asked)
            tables.append(_best(q, p, asked, points, n_points))
            if length > len(points[0]):
                tables.append(_best(p, q, points, asked, n_queries[chosen]))
    return pa.concat_tables(tables)


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, best_n, best) for the rows (word, n) that have words one edit away."""
    total = words.count()
    cells = max(1, total // CELL)
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect()] if cells > 1 else [""]
    tree, _ = grow(letter_counts(sample), max(1, len(sample) // cells) if cells > 1 else 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            vectors = letter_counts(texts)
            length = np.fromiter(map(len, texts), np.int64, len(texts))
            for asks, shorter, fewer, more in ((False, 0, 0, 0), (True, 0, 1, 1), (True, 1, 1, 0)):
                for cell, rows in reach(tree, vectors, fewer, more):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(length[rows] - shorter), pa.array(np.full(len(rows), cell)), pa.array(np.full(len(rows), asks)),
                         *(batch.column(c).take(pa.array(rows)) for c in ("word", "n"))], names=["length", "cell", "asks", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(deal, "length long, cell long, asks boolean, word string, n long")
    found = dealt.groupBy("length", "cell").applyInArrow(_search, "word string, n_near long, best_n long, best string")
    first = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("_best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select(
        "word", "n_near", (-F.col("_best.n")).alias("best_n"), F.col("_best.word").alias("best"))


def _roots(links: DataFrame, factor: int) -> DataFrame:
    """The last word that each word's forms lead to. Counts grow by ``factor`` each step, so chains are short."""
    most = links.agg(F.max("form_n")).first()[0] or 1
    links = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, factor) + 2))):
        further = links.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        links = links.join(further, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_next", "root").alias("root"))
    return links


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 7, least: int = 2, slip: int | None = None) -> DataFrame:
    """Rows (word, n) of the words of ``shortest`` letters and ``least`` occurrences or more, A-Z in lower case.

    With ``slip``, one occurrence in so many loses a letter, chosen by a checksum of document
    id and word: known misspellings, to measure the grouping by. A null id counts as empty.
    """
    word = F.translate("_run", CAPITALS, CAPITALS.lower())
    words = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("_id"), F.explode(F.regexp_extract_all(text, F.lit(RUN))).alias("_run"))
    words = words.where(F.length("_run") >= shortest).select("_id", word.alias("word"))
    if slip:
        print_ = F.crc32(F.concat("_id", F.lit(":"), "word"))
        words = words.withColumn("_print", print_).withColumn("_k", (F.col("_print") % F.length("word")).cast("int"))
        cut = F.concat(F.substring("word", F.lit(1), F.col("_k")), F.substring("word", F.col("_k") + 2, F.length("word")))
        words = words.select(F.when(F.col("_print") % slip == 0, cut).otherwise(F.col("word")).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for every row (word, n); words are distinct.

    ``form`` is the most frequent word one edit away (the first in code-point order, if
    several), where it is ``factor`` times as frequent as the word, else null. ``root`` is
    what following forms leads to, the word itself without one.
    """
    words = saved(words, "counted-words")
    near = words.join(near_words(words), "word", "left")
    form = F.col("best_n") >= factor * F.col("n")
    judged = saved(near.select("word", F.when(form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(form, F.col("best_n")).alias("form_n")), "near-words")
    roots = _roots(judged.where("form is not null"), factor)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
