"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected on a few random directions, shifted, and ordered along a Hilbert
curve, on which points that lie close together tend to stay close. A sample of the vectors
divides each curve into blocks of about equal size; a query is then compared with the blocks
around its place. Many curves with other directions and shifts catch neighbours that one
curve separates. Their findings are merged and ranked by the exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emplens.llm.tables import kept, with_package
from emplens.session import read_table

CURVES = 32
#: Projected dimensions of a curve, and bits of each: fine enough to tell apart what lies very close together.
DIMENSIONS, BITS = 12, 24
#: Standard deviations from the centre to the edge of the grid.
REACH = 24
#: Rows around a query that each curve compares it with, at least.
WINDOW = 2000
#: In large tables the window is this share of the rows: vectors without structure need nearly as much at any size.
WINDOW_SHARE = 0.01
#: Scales and blocks are fitted on at most so many vectors.
FITTED_VECTORS = 10_000
#: Rows of a block at most, about.
BLOCK_ROWS = 50_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells (rows of non-negative integers below ``2 ** bits``).

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once. Places that need
    more than 63 bits are byte strings, which sort the same way.
    """
    x = cells.astype(np.int32).T.copy()
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for axis in x:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    x[1:] = np.bitwise_xor.accumulate(x, axis=0)[1:]
    parity = np.zeros_like(x[0])
    for level in range(1, bits):
        parity ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= parity
    if bits * len(x) > 63:
        packed = np.packbits(np.stack([axis >> level & 1 for level in reversed(range(bits)) for axis in x], axis=1).astype(bool), axis=1)
        return packed.view(f"S{packed.shape[1]}")[:, 0]
    keys = np.zeros(x.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in x:
            keys = keys << 1 | axis >> level & 1
    return keys


class Curves:
    """Directions, scales, shifts and sampled places of all curves, the same on every worker."""

    def __init__(self, sample: np.ndarray, curves: int = CURVES, seed: int = 1):
        chance = np.random.default_rng(seed)
        width = sample.shape[1]
        self.dimensions = min(DIMENSIONS, width)
        self.directions = np.stack([np.linalg.qr(chance.normal(size=(width, width)))[0][:, :self.dimensions]
                                    for _ in range(curves)])
        projected = sample @ self.directions
        self.centre, self.spread = projected.mean(axis=1), np.maximum(projected.std(axis=1), 1e-12)
        self.shifts = chance.random((curves, self.dimensions))
        self.sampled = [np.sort(keys) for keys in self.keys(sample)]

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The keys of ``vectors`` on one curve after another."""
        for directions, centre, spread, shift in zip(self.directions, self.centre, self.spread, self.shifts):
            # What lies beyond the grid joins its edge.
            place = ((vectors @ directions - centre) / spread + shift - 0.5) / REACH
            yield hilbert_keys(np.clip(np.floor((place + 1) * 2**(BITS - 1)), 0, 2**BITS - 1), BITS)

    def places(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The share of the sample that comes before each of ``vectors``, on one curve after another."""
        for sampled, keys in zip(self.sampled, self.keys(vectors)):
            yield np.searchsorted(sampled, keys) / len(sampled)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and free of null, NaN and infinite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = CURVES,
                       window: int | None = None) -> DataFrame:
    """The ``k`` nearest vectors found for each query among all rows (``vec_id``, ``embedding``) but itself.

    ``is_query`` is a condition on ``vec_id``. Each of ``curves`` compares a query with about ``window`` rows or more;
    without ``window``, their number follows from the size of the table. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; equal distances are ordered by ``vec_id``. Rows repeating a ``vec_id`` are
    one, with the smallest of their vectors if they differ. Unusable
    vectors take no part, nor do those whose length is not the most common one. A table without
    usable vectors gives an empty result.
    """
    schema = "query_id bigint, vec_id bigint, score double"
    spark = vectors.sparkSession
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
            .where("vec_id is not null").where(usable(F.col("embedding"))))
    rows = kept(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").take(1)
    if not lengths:
        return spark.createDataFrame([], schema).selectExpr("query_id", "cast(null as int) rank", "vec_id", "score")
    width, count = lengths[0]
    rows = rows.where(F.size("embedding") == width)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).select("embedding").toArrow()
    fitted = Curves(np.unique(np.array(sample.column(0).to_pylist(), np.float64), axis=0), curves)
    window = window or max(WINDOW, int(count * WINDOW_SHARE))
    blocks, reach = max(1, count // min(window, BLOCK_ROWS)), min(0.5, window / count / 2)

    # Of equal vectors, the k + 1 smallest ids are all that any query can need, and one query asks for all.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = rows.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth")
    queries = rows.where(is_query)
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("asked"))
    searched = (candidates.select("vec_id", "embedding", F.lit(False).alias("query"))
                .unionByName(asked.select(F.col("asked").alias("vec_id"), "embedding", F.lit(True).alias("query"))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column(1).flatten().to_numpy().reshape(-1, width)
                vector = pa.array([v.tobytes() for v in flat], pa.binary())
                around = np.where(batch.column(2).to_numpy(zero_copy_only=False), reach, 0)
                for curve, places in enumerate(fitted.places(flat.astype(np.float64))):
                    # Near an end of the curve, the window lies to one side.
                    middle = np.clip(places, around, 1 - around)
                    first, last = (np.clip((blocks * edge).astype(np.int64), 0, blocks - 1) for edge in (middle - around, middle + around))
                    for step in range((last - first).max() + 1):
                        here = pa.array(np.flatnonzero(first + step <= last))
                        yield pa.RecordBatch.from_pydict({
                            "curve": pa.array([curve] * len(here), pa.int32()), "block": pa.array(first + step).take(here),
                            "vec_id": batch.column(0).take(here), "query": batch.column(2).take(here), "vector": vector.take(here)})

    def search(block: pa.Table) -> pa.Table:
        ids, query = (block[name].to_numpy() for name in ("vec_id", "query"))
        points = np.frombuffer(b"".join(block["vector"].to_pylist()), np.float32).reshape(-1, width).astype(np.float64)
        near, near_ids, wanted, wanted_ids = points[~query], ids[~query], points[query], ids[query]
        squares, found = np.square(near).sum(axis=1), []
        for at in range(0, len(wanted) if len(near) else 0, 100):
            # Products tell quickly, up to rounding, which rows can be among the nearest.
            for asked_id, point, products in zip(wanted_ids[at:at + 100], wanted[at:at + 100], wanted[at:at + 100] @ near.T):
                rough, close = squares - 2 * products, np.arange(len(near))
                if len(near) > k + 1:
                    close = np.flatnonzero(rough <= np.partition(rough, k)[k] + 1e-12 * (squares.max() + point @ point))
                distance = np.sqrt(np.square(near[close] - point).sum(axis=1))
                best = np.lexsort((near_ids[close], distance))[:k + 1]
                found.append((np.full(len(best), asked_id), near_ids[close[best]], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in (np.int64, np.int64, float)]
        return pa.table(dict(zip(("asked", "vec_id", "score"), columns)))

    placed = with_package(searched).mapInArrow(place, "curve int, block bigint, vec_id bigint, query boolean, vector binary")
    found = placed.groupBy("curve", "block").applyInArrow(search, "asked bigint, vec_id bigint, score double").distinct()
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1).drop("nth")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").select("query_id", "asked")
            .join(found, "asked").where(F.col("query_id") != F.col("vec_id"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def searched_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
