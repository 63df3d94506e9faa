"""Phrases whose words keep together: collocation mining by best-first branch and bound.

A phrase of two to four words scores ``floor(2,000,000 a / (l + r))`` at its worst cut,
where a, l and r count the phrase and the two parts that the cut leaves. Growing a
phrase can only lower a, so the counts of a prefix (or suffix) and of its own parts
bound the score of everything that begins (or ends) with it.

All words and word pairs are counted. Longer phrases are counted only around the part
of the frontier whose bound reaches a threshold: first one that the best pairs of each
language set, then lower ones, until ``limit`` phrases of the language survive at or
above it. Then all phrases that score as much are known, ties included, and so are the
longer phrases that decide whether they survive; nothing below can enter the result.

Phrases do not cross the marks ``. , ; : ! ?`` or line breaks. Everything is per
language; a null language is ``und``. Null and empty texts have no words, repeated rows
count again, an empty table gives an empty result, other columns are not read. Words and
phrases are counted by 64-bit fingerprints, which keeps rows small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fluxguard.llm import arrays as A
from fluxguard.llm.components import saved

BREAK = A.byte_class((0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
WORD = ~(BREAK | A.byte_class((0x20, 0x20), (0x09, 0x09)))

LONGEST = 4
SCALE = 2_000_000
# Bits of the filter that tells tasks which phrases to grow. Strays that pass it are counted in vain, none is missed.
FILTER_BITS = 1 << 27
# The first threshold lets in so many pairs for each phrase wanted; each later one so many times as many.
FIRST, WIDER = 4, 8
# Distinct phrases that a task gathers before it passes their counts on.
GATHERED = 400_000


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, word starts and ends, fingerprints with the language in them, and the text of each word."""
    data, offsets = A.utf8(batch.column("text"))
    data = A.LOWER[data]
    starts, ends, first = A.word_spans(data, offsets, WORD)
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    lang = batch.column("seed").to_numpy().view(np.uint64)
    return data, starts, ends, A.mix(A.span_hashes(A.prefix_sums(data), starts, ends) ^ lang[text]), text


def _longer(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Fingerprints of phrases from those of their words but the last, and but the first."""
    return A.mix(head * np.uint64(0x9E3779B97F4A7C15) + tail)


def _seeded(docs: DataFrame, lang: str, text: str) -> DataFrame:
    name = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    return docs.select(name.alias("lang"), F.xxhash64(name).alias("seed"), F.col(text).alias("text"))


def _count_words(docs: DataFrame) -> DataFrame:
    """Rows (p, lang, text, n) for every distinct word of a language."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in A.slices(whole, "text"):
                data, starts, ends, prints, text = _words(batch)
                distinct, first, times = np.unique(prints, return_index=True, return_counts=True)
                begin, length = starts[first], (ends - starts)[first]
                words = pa.LargeStringArray.from_buffers(
                    len(first), pa.py_buffer(np.append(0, np.cumsum(length)).astype(np.int64)), pa.py_buffer(data[A.ranges(begin, length)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), batch.column("lang").take(pa.array(text[first])), words.cast(pa.string()), pa.array(times)],
                    names=["p", "lang", "text", "n"])

    return docs.mapInArrow(scan, "p long, lang string, text string, n long").groupBy("p", "lang", "text").agg(F.sum("n").alias("n"))


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the fingerprints ``p``, built by Spark in parts of fixed size."""
    place = F.pmod("p", F.lit(FILTER_BITS)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in parts:
        bits[(r.part - 1) * 4096:r.part * 4096] = np.frombuffer(r.bits, np.uint8)
    return bits


def _count_phrases(docs: DataFrame, size: int, heads: np.ndarray, tails: np.ndarray | None, least: int) -> DataFrame:
    """Rows (p, head, tail, n) of the phrases of ``size`` words that occur ``least`` times or more.

    Without ``tails``, both parts of a phrase must be in ``heads``; with it, the first part
    in ``heads`` or the last one in ``tails``.
    """
    sent = docs.sparkSession.sparkContext.broadcast((heads, tails))

    def has(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
        place = prints.view(np.int64) & (FILTER_BITS - 1)
        return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0

    def counted(found: list[tuple]) -> tuple:
        p, head, tail, n = (np.concatenate(c) for c in zip(*found, strict=True))
        distinct, first, which = np.unique(p, return_index=True, return_inverse=True)
        return distinct, head[first], tail[first], np.bincount(which, n, len(distinct)).astype(np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, tails = sent.value
        found, many = [], 0

        def rows() -> pa.RecordBatch:
            p, head, tail, n = found[0]
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (p, head, tail, n)], names=["p", "head", "tail", "n"])

        for whole in batches:
            for batch in A.slices(whole, "text"):
                data, starts, _, prints, text = _words(batch)
                piece = np.cumsum(BREAK[data], dtype=np.int32)[starts]
                parts = prints
                for _ in range(size - 2):
                    parts = _longer(parts[:-1], parts[1:])
                if len(parts) < 2:
                    continue
                near = size - 1
                together = (piece[near:] == piece[:-near]) & (text[near:] == text[:-near])
                head, tail = parts[:-1][together], parts[1:][together]
                grown = has(heads, head) & has(heads, tail) if tails is None else has(heads, head) | has(tails, tail)
                head, tail = head[grown], tail[grown]
                found.append(counted([(_longer(head, tail), head, tail, np.ones(len(head), np.int64))]))
                many += len(found[-1][0])
                if many > GATHERED:
                    found = [counted(found)]
                    if len(found[0][0]) > GATHERED // 2:
                        yield rows()
                        found = []
                    many = sum(len(f[0]) for f in found)
        if found:
            found = [counted(found)]
            yield rows()

    return docs.mapInArrow(scan, "p long, head long, tail long, n long").groupBy("p", "head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scored(counts: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """Counted phrases with their text, the counts of all prefixes and suffixes, their worst cut and both bounds.

    ``shorter`` has the phrases of one word less, in the same form.
    """
    head = shorter.select(F.col("p").alias("head"), "lang", "text", F.col("lefts").alias("_lefts"))
    tail = shorter.select(F.col("p").alias("tail"), F.substring_index("text", " ", -1).alias("_last"), F.col("rights").alias("_rights"))
    rows = counts.join(head, "head").join(tail, "tail").select(
        "p", "head", "tail", "n", "lang", F.concat_ws(" ", "text", "_last").alias("text"),
        F.concat("_lefts", F.array("n")).alias("lefts"), F.concat("_rights", F.array("n")).alias("rights"))

    def score(total: Column) -> Column:
        # Decimals: the product may pass 64 bits.
        return F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(7,0)"), total.cast("decimal(20,0)"))

    cuts = []
    for k in range(1, size):
        left, right = F.col("lefts")[k - 1], F.col("rights")[size - k - 1]
        cuts.append(F.struct(score(left + right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    worst = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    # Whatever begins with the phrase leaves a left part among its own prefixes and a right part of at least its own count.
    begins, ends = (F.least(F.lit(SCALE // 2), *[score(F.col(c)[k] + F.col("n")) for k in range(size - 1)]) for c in ("lefts", "rights"))
    return rows.withColumns({"_worst": worst, "begins": begins, "ends": ends}).select(
        "p", "head", "tail", "n", "lang", "text", "lefts", "rights", "begins", "ends", "_worst.score", "_worst.l", "_worst.r")


def _thresholds(pairs: DataFrame, languages: DataFrame, wanted: int) -> DataFrame:
    """Per language a score that about ``wanted`` pairs reach; 0 where there are fewer."""
    steps = pairs.join(languages, "lang").groupBy("lang", F.expr("score div 1000 * 1000").alias("step")).agg(F.count("*").alias("n"))
    reached = steps.withColumn("n", F.sum("n").over(W.partitionBy("lang").orderBy(F.desc("step"))))
    found = reached.where(F.col("n") >= wanted).groupBy("lang").agg(F.max("step").alias("least"))
    return saved(languages.join(found, "lang", "left").select("lang", F.coalesce("least", F.lit(0)).cast("long").alias("least")), "thresholds")


def _surviving(phrases: DataFrame, longer: DataFrame | None, limits: DataFrame) -> DataFrame:
    """Phrases that reach their language's threshold and are not mostly part of one longer phrase.

    ``longer`` has all counts of phrases with one word more, also of those that are too
    weak to be scored: such a phrase still tells that another is only a part of it.
    """
    good = phrases.join(limits, "lang").where("score >= least")
    if longer is None:
        return good
    around = longer.select(F.explode(F.array("head", "tail")).alias("p"), F.col("n").alias("_longer")).groupBy("p").agg(F.max("_longer").alias("_longer"))
    return good.join(around, "p", "left").where("_longer is null or 5 * _longer < 4 * n").drop("_longer")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", limit: int = 2000, least: int = 30) -> DataFrame:
    """Rows (``lang``, rank, phrase, a, l, r, n, score): each language's ``limit`` best phrases.

    ``a``, ``l`` and ``r`` count the phrase and its parts at the worst cut, ``n`` all words of
    the language. Phrases with fewer than ``least`` occurrences are left out, and so are
    those inside a longer phrase with four fifths of their occurrences or more. Order: score,
    then a, both descending, then phrase by its bytes.
    """
    docs = _seeded(docs, lang, text)
    words = saved(_count_words(docs), "words")
    totals = saved(words.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    frequent = words.where(F.col("n") >= least).select(
        "p", "n", "lang", "text", F.array("n").alias("lefts"), F.array("n").alias("rights"))
    pairs = saved(_scored(_count_phrases(docs, 2, _filter(frequent), None, least), frequent, 2), "pairs")
    found, languages, wanted = None, totals.select("lang"), FIRST * limit
    while True:
        limits = _thresholds(pairs, languages, wanted)
        levels, counts = [pairs], []
        for size in range(3, LONGEST + 1):
            grown = levels[-1].join(limits, "lang")
            begins, ends = _filter(grown.where("begins >= least")), _filter(grown.where("ends >= least"))
            if not begins.any():
                break
            counts.append(saved(_count_phrases(docs, size, begins, ends, least), "phrase-counts"))
            levels.append(saved(_scored(counts[-1], levels[-1], size), "phrases"))
        best = None
        for phrases, longer in zip(levels, [*counts, None], strict=True):
            good = _surviving(phrases, longer, limits).select("lang", "text", "n", "l", "r", "score", "least")
            best = good if best is None else best.union(good)
        best = saved(best, "surviving-phrases")
        settled = limits.join(best.groupBy("lang").agg(F.count("*").alias("_many")), "lang", "left").where(
            (F.col("least") == 0) | (F.col("_many") >= limit)).select("lang")
        done = best.join(settled, "lang", "left_semi")
        found = done if found is None else found.union(done)
        languages = saved(limits.select("lang").join(settled, "lang", "left_anti"), "open-languages")
        if languages.isEmpty():
            break
        wanted *= WIDER
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "l", "r", "score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.join(totals, "lang").select(F.col("lang").alias(lang), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
