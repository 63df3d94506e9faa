"""Approximate nearest neighbours by cosine over several shifted Hilbert curves.

Every vector is projected on a few random axes and gets its place on a Hilbert
curve, once per ordering, each with other axes and another shift. An ordering is
cut into cells of about equally many vectors. A query looks into its own cell and
the neighbouring ones in all orderings, and its best candidates are merged and
ranked by the exact cosine of the original vectors in double precision.

Axes, cells and the number of neighbouring cells are fitted on a sample of at most
``SAMPLE`` vectors, chosen by a hash of the id: the window is the narrowest that
finds ``recall`` of the sample's own nearest neighbours. Vectors without structure
need wide windows, clustered ones narrow ones. All vectors are indexed.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part. Of equal vectors only the ``k + 1`` smallest
ids can be in any answer, so only those are kept. A query never finds its own id.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SAMPLE = 10_000
ORDERINGS = 4
AXES = 8
BITS = 7
CELLS = 16
# Vectors and queries that meet in one task.
BLOCK = 20_000


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points (n, axes) below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for row in x:
            turned = (row & q) != 0
            swapped = np.where(turned, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turned, low, swapped)
            row ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | (row >> level & 1)
    return place


class Curves(NamedTuple):
    """Fitted orderings: axes (orderings, dimensions, axes), their centre and scale, shifts, cell borders, window."""

    axes: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    shifts: np.ndarray
    borders: np.ndarray
    window: int

    def places(self, units: np.ndarray) -> np.ndarray:
        """Curve places (orderings, n) of unit vectors."""
        out = []
        for axes, centre, scale, shift in zip(self.axes, self.centre, self.scale, self.shifts, strict=True):
            within = ((units @ axes - centre) / scale / 8 + 0.5) * 0.75 + shift
            out.append(hilbert(np.clip(within * (1 << BITS), 0, (1 << BITS) - 1)))
        return np.array(out)

    def cells(self, units: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(b, p, side="right") for b, p in zip(self.borders, self.places(units), strict=True)])


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_curves(sample: np.ndarray, k: int, recall: float, seed: int = 5) -> Curves:
    """Fit orderings and window to sampled vectors (n, dimensions)."""
    rng, units = np.random.default_rng(seed), _units(sample)
    size = sample.shape[1]
    axes = np.array([np.linalg.qr(rng.normal(size=(size, size)))[0][:, :AXES] for _ in range(ORDERINGS)])
    on_axes = np.einsum("nd,oda->ona", units, axes)
    curves = Curves(axes, on_axes.mean(axis=1), on_axes.std(axis=1) + 1e-9, rng.uniform(0, 0.25, (ORDERINGS, axes.shape[2])), np.zeros((ORDERINGS, 0)), 0)
    borders = np.quantile(curves.places(units), np.arange(1, CELLS) / CELLS, axis=1, method="nearest").T
    curves = curves._replace(borders=borders)
    asked = np.arange(min(len(units), 400))
    near = units[asked] @ units.T
    near[asked, asked] = -2
    cells = curves.cells(units)
    best = np.argsort(-near, axis=1)[:, :min(k, max(len(units) - 1, 1))]
    away = np.abs(cells[:, asked, None] - cells[:, best]).min(axis=0)
    return curves._replace(window=int(np.quantile(away, recall, method="higher")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables have the columns ``vec_id`` and ``vector``. Ties go to the smaller id.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v")).where(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))

    all_rows = usable(vectors)
    same = W.partitionBy("v").orderBy("id")
    distinct = all_rows.distinct().withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    sample = [r.v for r in all_rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    result = "query_id long, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], result.replace(", vec_id", ", rank int, vec_id"))
    size = max({len(v) for v in sample}, key=[len(v) for v in sample].count)
    curves = fit_curves(np.array([v for v in sample if len(v) == size], np.float64), k, recall)
    n = vectors.count()
    blocks, query_blocks = -(-n // (CELLS * BLOCK)), -(-queries.count() // BLOCK)

    def placed(reach: int, own_blocks: int, other_blocks: int, is_query: bool):
        def place(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                column = batch.column("v")
                units = _units(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size))
                ids = batch.column("id").to_numpy()
                for ordering, cells in enumerate(curves.cells(units)):
                    for step in range(-reach, reach + 1):
                        inside = np.flatnonzero((cells + step >= 0) & (cells + step < CELLS))
                        for other in range(other_blocks):
                            own = ids[inside] // 50 % own_blocks
                            pair = (other * own_blocks + own) if is_query else (own * other_blocks + other)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(((ordering * CELLS + cells[inside] + step) * own_blocks * other_blocks + pair).astype(np.int64)),
                                 batch.column("id").take(pa.array(inside)), column.take(pa.array(inside))], names=["cell", "id", "v"])
        return place

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        q, v = (t.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size) for t in (left, right))
        q_ids, v_ids = left.column("id").to_numpy(), right.column("id").to_numpy()
        found = []
        unit = _units(v).T if len(v) else v.T
        for start in range(0, len(q), 256) if len(v) else ():
            part, part_ids = q[start:start + 256], q_ids[start:start + 256]
            near = _units(part) @ unit
            near[part_ids[:, None] == v_ids] = -2
            least = np.partition(near, max(len(v) - k, 0), axis=1)[:, max(len(v) - k, 0)]
            # Rounding may part equal scores here, so what is nearly as good is ranked too.
            i, j = np.nonzero((near >= least[:, None] - 1e-12) & (near > -1.5))
            a, b = part[i], v[j]
            exact = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
            found.append((part_ids[i], v_ids[j], exact))
        columns = [np.concatenate([f[c] for f in found]) if found else [] for c in range(3)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    fitting = F.size("v") == size
    kind = distinct.schema["v"].dataType.simpleString()
    schema = f"cell long, id long, v {kind}"
    there = distinct.where(fitting).mapInArrow(placed(0, blocks, query_blocks, False), schema)
    asked = usable(queries).where(fitting).distinct().mapInArrow(placed(curves.window, query_blocks, blocks, True), schema)
    found = asked.groupBy("cell").cogroup(there.groupBy("cell")).applyInArrow(best, result)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
