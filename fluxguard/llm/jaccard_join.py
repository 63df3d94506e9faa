"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The join is the product of the sparse document by n-gram incidence matrix with its
transpose, computed in blocks that can hold a result:

* Documents with equal n-gram sets are one class from the start.
* All n-grams are put in one order, the corpus-wide frequent ones last. Two sets
  with Jaccard t or more share an n-gram among the first ``n - ceil(t n) + 1`` of
  each, so only those columns are grouped. Pairs whose sizes or remaining n-grams
  cannot reach the overlap are discarded before any text is read.
* The overlap of the remaining pairs is counted on their whole sets.

A column shared by many classes is not expanded into all pairs. Each class goes into two
blocks of classes that share a column with it. The block's incidence matrix is multiplied by
its transpose, a slice of n-grams at a time, so that overlaps add up. Blocks of the two
kinds are cut apart differently, which joins most of a large group of near copies at once.
Classes joined this way are not compared again: what is left are pairs between the
largest component of a column and the rest of it. So no link between components is lost,
whatever the group sizes.

Words are runs of bytes other than white space after lower-casing A-Z. A text with
fewer words than the n-gram length has its whole word sequence as one n-gram; a
null or blank text has an empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fluxguard.llm import arrays as A
from fluxguard.llm.components import components, saved

WORD = ~A.byte_class((0x20, 0x20), (0x09, 0x0D))

# Classes in one column that are compared pair by pair; longer columns go pass by pass.
SHORT_COLUMN = 12
# Frequent n-grams whose order is known to all tasks. The bound affects speed only.
FREQUENT = 200_000
# Classes that a task remembers, to count n-grams over and to leave out repeated sets.
SEEN = 5000
# Words of 64 bits that sum up a set in the long columns, to discard pairs that differ too much.
BIT_WORDS = 8
BITS = [f"bits{k}" for k in range(BIT_WORDS)]
# Classes in one block of a long column, n-grams of all its sets that one product takes, and n-grams whose overlaps are added up at once.
BLOCK, PRODUCT, SLICE = 256, 300_000, 2048


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram fingerprints of each text."""
    data, offsets = A.utf8(texts)
    data = A.LOWER[data]
    starts, ends, first = A.word_spans(data, offsets, WORD)
    prints = np.concatenate([A.span_hashes(A.prefix_sums(data), starts, ends), np.zeros(words, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    inside = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    for k in range(words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside > k, prints[k:k + len(starts)], np.uint64(0))
    total = A.mix(total)
    return [np.unique(total[a:max(b - words + 1, a + (b > a))]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def set_class(grams: np.ndarray) -> int:
    """Fingerprint of a whole set; 0 for the empty one."""
    with np.errstate(over="ignore"):
        return int(A.mix(np.array([A.mix(grams + np.uint64(77)).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0]) if len(grams) else 0


def _needed(sizes, share: float):
    """Overlap that two sets with these sizes together need."""
    return np.ceil(share / (1 + share) * sizes - 1e-9)


def _sketch(grams: np.ndarray) -> np.ndarray:
    """For each residue of the n-grams, one bit: whether their number is odd. There is about one residue per n-gram.

    Two sets differ in at least as many n-grams as their sketches differ in bits, also
    after the longer sketch was folded to the length of the shorter one.
    """
    size = 64 * BIT_WORDS
    while size < len(grams):
        size *= 2
    return np.packbits(np.bincount((grams % np.uint64(size)).view(np.int64), minlength=size).astype(np.uint8) & 1)


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _summary(docs: DataFrame, doc_id: str, text: str, words: int) -> tuple[DataFrame, DataFrame]:
    """Per document: id, set size, class, sketches and the text's fingerprint; and the n-grams common in some batch, with counts."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {kind}, n long, class long, {', '.join(f'{b} long' for b in BITS)}, sketch binary, print long, gram long, times long"
    names = ["n", "class", *BITS, "sketch", "print"]

    def rows(id_type: pa.DataType, **columns) -> pa.RecordBatch:
        types = {"id": id_type} | {c: pa.int64() for c in (*names, "gram", "times")} | {"sketch": pa.binary()}
        count = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(count, kind)) for c, kind in types.items()], names=list(types))

    def common(seen: dict[int, np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen.values()]), return_counts=True)
        often = counts >= max(SHORT_COLUMN, len(seen) // 1000)
        return rows(id_type, gram=pa.array(grams[often].view(np.int64)), times=pa.array(counts[often], pa.int64()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        id_type = None
        for whole in batches:
            id_type = whole.schema.field("id").type
            for batch in A.slices(whole, "text"):
                sets = ngram_sets(batch.column("text"), words)
                classes, sketches = [set_class(s) for s in sets], [_sketch(s) for s in sets]
                seen.update(zip(classes, sets, strict=True))
                short = np.array([_fold(k, 8 * BIT_WORDS) for k in sketches]).view(np.int64)
                yield rows(id_type, id=batch.column("id"), n=pa.array([len(s) for s in sets], pa.int64()), **{"class": pa.array(classes, pa.int64())},
                           **dict(zip(BITS, map(pa.array, short.T.copy()), strict=True)), sketch=pa.array([k.tobytes() for k in sketches], pa.binary()),
                           print=batch.column("print"))
            if len(seen) > SEEN:
                yield common(seen, id_type)
                seen = {}
        if seen:
            yield common(seen, id_type)

    table = saved(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("print")).mapInArrow(scan, schema), "ngram-classes")
    return table.where("gram is null").drop("gram", "times"), table.where("gram is not null").select("gram", "times")


def _most_frequent(grams: DataFrame) -> np.ndarray:
    """Fingerprints of the n-grams that are most common in the corpus, the most frequent last."""
    rows = grams.groupBy("gram").agg(F.sum("times").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT).toPandas()
    return rows["gram"].to_numpy()[::-1].copy().view(np.uint64)


def _columns(docs: DataFrame, text: str, words: int, share: float, frequent: np.ndarray) -> DataFrame:
    """The leading n-grams of every class: gram, class, set size and place in the order."""
    by_value = np.argsort(frequent)
    sent = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rank = sent.value
        seen: set[int] = set()
        for whole in batches:
            if len(seen) > SEEN:
                seen = set()
            for batch in A.slices(whole, "text"):
                grams, classes, sizes, places = [], [], [], []
                for s in ngram_sets(batch.column("text"), words):
                    if not len(s) or (c := set_class(s)) in seen:
                        continue
                    seen.add(c)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                        late = common[at] == s
                        s = np.concatenate([s[~late], s[late][np.argsort(rank[at[late]])]])
                    lead = len(s) - int(np.ceil(share * len(s) - 1e-9)) + 1
                    grams.append(s[:lead])
                    classes.append(np.full(lead, c))
                    sizes.append(np.full(lead, len(s), np.int32))
                    places.append(np.arange(lead, dtype=np.int32))
                if grams:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(grams).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (classes, sizes, places))],
                        names=["gram", "class", "n", "place"])

    return docs.select(F.col(text).alias("text")).mapInArrow(scan, "gram long, class long, n int, place int")


def _short_pairs(columns: DataFrame, share: float, short: int) -> DataFrame:
    """Pairs (a, b) of the short columns; rows (a, gram, n, place) with a null b for members of long ones."""

    def pairs(gram, cls, n, place):
        found = [np.zeros((0, 2), np.int64)]
        for step in range(1, short):
            i = np.flatnonzero(gram[step:] == gram[:-step])
            if not len(i):
                break
            j = i + step
            fit = np.minimum(n[i] - place[i], n[j] - place[j]) >= _needed(n[i] + n[j], share)
            fit &= cls[i] != cls[j]
            found.append(np.stack([np.minimum(cls[i], cls[j])[fit], np.maximum(cls[i], cls[j])[fit]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "class", "n", "place"]
        held = [np.zeros(0, np.int64)] * 4
        running = None  # a long column that earlier batches have begun

        def table(a, b, *rest):
            rest = rest or [None] * 3
            kinds = [pa.int64(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())] +
                [pa.nulls(len(a), t) if r is None else pa.array(r, t) for r, t in zip(rest, kinds, strict=True)],
                names=["a", "b", "gram", "n", "place"])

        def split(rows, last: bool):
            nonlocal held, running
            gram = rows[0]
            first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])) if len(gram) else np.zeros(0, int)
            length = np.diff(np.append(first, len(gram)))
            long = length >= short
            if len(first) and gram[0] == running:
                long[0] = True
            keep = 0
            if len(first) and not last:
                if long[-1]:
                    running = gram[-1]
                else:
                    keep = length[-1]
            held = [r[len(gram) - keep:] for r in rows]
            member = np.repeat(long, length)[:len(gram) - keep]
            g, c, n, p = (r[:len(gram) - keep] for r in rows)
            yield table(c[member], None, g[member], n[member], p[member])
            several = ~member & np.repeat(length > 1, length)[:len(gram) - keep]
            found = pairs(g[several], c[several], n[several], p[several])
            yield table(found[:, 0], found[:, 1])

        for batch in batches:
            rows = [np.concatenate([h, batch.column(k).to_numpy()]) for h, k in zip(held, names, strict=True)]
            yield from split(rows, False)
        yield from split(held, True)

    ordered = columns.repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(scan, "a long, b long, gram long, n int, place int")


def _class_texts(docs: DataFrame, text: str, classes: DataFrame) -> DataFrame:
    """One compressed text of each of the ``classes``, found by its fingerprint."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1, write_content_size=True).compress
        for batch in batches:
            _, first = np.unique(batch.column("print").to_numpy(), return_index=True)
            for start in range(0, len(first), 256):
                one = batch.take(pa.array(first[start:start + 256]))
                yield pa.RecordBatch.from_arrays(
                    [one.column("print"), pa.array([squeeze(t.as_py().encode()) for t in one.column("text")], pa.binary())], names=["print", "text"])

    one = W.partitionBy("class").orderBy("class")
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("print"), F.col(text).alias("text")).mapInArrow(scan, "print long, text binary")
    return texts.join(classes.select("print", "class"), "print").withColumn("_n", F.row_number().over(one)).where("_n = 1").select("class", "text")


def _linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, share: float) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough. Sketches rule out most others before any text is read."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = (1 - share) / (1 + share) * batch.column("n").to_numpy() + 1e-9
            fit = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = (np.frombuffer(k.as_buffer(), np.uint8) for k in (x, y))
                size = min(len(x), len(y))
                fit[i] = np.bitwise_count(_fold(x, size) ^ _fold(y, size)).sum() <= most[i]
            yield batch.select(["a", "b"]).filter(pa.array(fit))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                left, right = (ngram_sets(pa.array([zstandard.decompress(t.as_py()).decode() for t in batch.column(c)], pa.string()), words) for c in ("x", "y"))
                fit = []
                for s, t in zip(left, right, strict=True):
                    both = len(s) + len(t) - len(np.union1d(s, t))
                    fit.append(both >= share * (len(s) + len(t) - both) - 1e-9)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(fit, pa.bool_()))

    x, y = (classes.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(s)) for c, s in (("a", "x"), ("b", "y")))
    pairs = saved(pairs.join(x, "a").join(y, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "x", "y").mapInArrow(near, "a long, b long"), "near-pairs")
    # Each side meets the narrow pairs, so few pairs leave the texts where they are.
    x = texts.join(pairs, F.col("class") == F.col("a")).select("a", "b", F.col("text").alias("x"))
    y = texts.join(pairs, F.col("class") == F.col("b")).select("a", "b", F.col("text").alias("y"))
    return x.join(y, ["a", "b"]).select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def linked_rows(sets: list[np.ndarray], share: float) -> np.ndarray:
    """For each set, the first one that it is linked to directly or through others; itself, if none."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An n-gram of a single set adds to no overlap.
    number = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(number[-1]) + 1, SLICE):
        low, high = np.searchsorted(column, [start, start + SLICE])
        part = np.zeros((len(sets), SLICE), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        overlap += (part @ part.T).astype(np.int64)
    linked = overlap >= share * (sizes[:, None] + sizes - overlap) - 1e-9
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first, len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def _block_links(long: DataFrame, texts: DataFrame, words: int, share: float) -> DataFrame:
    """Pairs (a, b) of classes in one component, found by products of blocks of the long columns."""

    def multiply(block: pa.Table) -> pa.Table:
        cls, texts = block.column("class").to_numpy(), block.column("text")
        pairs = [np.zeros((2, 0), np.int64)]
        sets: list[np.ndarray] = []
        held = 0
        for k in range(len(cls)):
            sets += ngram_sets(pa.array([zstandard.decompress(texts[k].as_py()).decode()], pa.string()), words)
            held += len(sets[-1])
            if held > PRODUCT or k + 1 == len(cls):
                own, first = cls[k + 1 - len(sets):k + 1], linked_rows(sets, share)
                moved = np.flatnonzero(first != np.arange(len(first)))
                pairs.append(np.stack([own[moved], own[first[moved]]]))
                sets, held = [], 0
        A.give_back()
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Classes with common n-grams mostly agree on which of their columns comes first, and which last.
    by = F.xxhash64("gram", F.lit(1))
    chosen = long.groupBy(F.col("a").alias("class")).agg(F.array(F.min_by("gram", by), F.max_by("gram", by)).alias("grams"))
    chosen = saved(chosen.select("class", F.posexplode("grams").alias("kind", "gram")), "chosen-columns")
    sizes = chosen.groupBy("kind", "gram").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 0")
    dealt = chosen.join(sizes, ["kind", "gram"]).withColumn("block", F.pmod(F.xxhash64("class", "kind"), F.col("blocks")))
    return dealt.join(texts, "class").select("kind", "gram", "block", "class", "text").groupBy("kind", "gram", "block").applyInArrow(multiply, "a long, b long")


def _across(long: DataFrame, roots: DataFrame, share: float) -> DataFrame:
    """Pairs (a, b) in long columns between classes of different components that may be similar enough."""
    rows = saved(long.join(roots, long.a == roots.node, "left").select("gram", F.col("a").alias("class"), "n", "place", F.coalesce("root", "a").alias("root"), *BITS),
                 "rooted-columns")
    parts = rows.groupBy("gram", "root").agg(F.count("*").alias("many")).groupBy("gram").agg(F.max_by("root", "many").alias("main"), F.count("*").alias("parts"))
    rest = rows.join(parts.where("parts > 1"), "gram").where("root != main").drop("main", "parts")
    pairs = rest.join(rows.select("gram", F.struct("class", "n", "place", "root", *BITS).alias("other")), "gram")
    both = F.col("n") + F.col("other.n")
    fit = F.least(F.col("n") - F.col("place"), F.col("other.n") - F.col("other.place")) >= F.ceil(F.lit(share / (1 + share)) * both - 1e-9)
    apart = reduce(add, (F.bit_count(F.col(b).bitwiseXOR(F.col(f"other.{b}"))) for b in BITS))
    fit &= apart <= F.lit((1 - share) / (1 + share)) * both + 1e-9
    return pairs.where((F.col("root") != F.col("other.root")) & fit).select(
        F.least("class", "other.class").alias("a"), F.greatest("class", "other.class").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, share: float = 0.75,
                    short_column: int = SHORT_COLUMN) -> DataFrame:
    """Rows (``doc_id``, n_shingles, component_id): set size and the smallest id linked directly or through others.

    Two documents are linked when their n-gram sets have a Jaccard similarity of
    ``share`` or more. Every row gives one result; a null id never names a component
    that has another id.
    """
    members, common = _summary(docs, doc_id, text, words)
    found = saved(_short_pairs(_columns(docs, text, words, share, _most_frequent(common)), share, short_column), "ngram-columns")
    wanted = found.select(F.explode(F.array("a", "b")).alias("class")).where("class is not null").distinct()
    classes = saved(members.drop("id").join(wanted, "class", "left_semi").dropDuplicates(["class"]), "wanted-classes")
    texts = saved(_class_texts(docs, text, classes), "class-texts")
    links = saved(_linked(found.where("b is not null").select("a", "b").distinct(), classes, texts, words, share), "links")
    long = found.where("b is null").drop("b")
    if long.isEmpty():
        roots = components(links)
    else:
        roots = components(links.union(_block_links(long, texts, words, share)))
        long = long.join(classes.select(F.col("class").alias("a"), *BITS), "a")
        more = saved(_linked(_across(long, roots, share), classes, texts, words, share), "links")
        if not more.isEmpty():
            roots = components(roots.union(more))
    classes = members.where("n > 0").groupBy("class").agg(F.min("id").alias("least"))
    rooted = classes.join(roots, F.col("class") == F.col("node"), "left").select("class", "least", F.coalesce("root", "class").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("class", "component_id")
    return members.join(named, "class", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
