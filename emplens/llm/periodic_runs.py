"""Finding passages that repeat themselves over and over, such as loops of generated text.

A run is a stretch of words in which each word equals the one a period later. Every run of
enough repeats holds a whole aligned block, of the dyadic size next to its period, together with
the block's copy one period on. So at each size the blocks are slid over the words that follow
them: squared differences, summed by convolution, are zero exactly where a block occurs again.
The distances found are seeds, and each is extended word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emplens.llm.tables import with_package

LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Size of the smallest blocks; periods below twice this size are all found at it.
FIRST_BLOCK = 8
#: A prime below 2**30 that is 1 more than a multiple of 2**23, and a generator of its units.
PRIME, GENERATOR = 998244353, 3
#: Numbers that one convolution holds at a time, about.
CONVOLVED = 1 << 19


def _transform(values: np.ndarray, root: int) -> np.ndarray:
    """Number-theoretic transform along the last axis, whose length is a power of two and the order of ``root``."""
    size = values.shape[-1]
    if size == 1:
        return values
    even, odd = _transform(np.stack([values[..., ::2], values[..., 1::2]]), root * root % PRIME)
    powers = np.ones(size // 2, np.int64)
    done, step = 1, root
    while done < len(powers):
        powers[done:2 * done] = powers[:done] * step % PRIME
        done, step = 2 * done, step * step % PRIME
    odd = odd * powers % PRIME
    return np.concatenate([even + odd, even - odd], axis=-1) % PRIME


def recurrences(codes: np.ndarray, starts: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` codes occur again: their starts, and distances from ``nearest`` to twice the size.

    Codes are small enough that a sum of squared differences stays below the prime, so it is exact.
    """
    width = 4 * size
    root = pow(GENERATOR, (PRIME - 1) // width, PRIME)
    padded = np.append(codes, np.zeros(width, np.int64))
    squares = np.append(0, np.cumsum(padded * padded))
    found = []
    for at in range(0, len(starts), max(1, CONVOLVED // width)):
        part = starts[at:at + max(1, CONVOLVED // width), None]
        blocks = np.zeros((len(part), width), np.int64)
        blocks[:, :size] = codes[part + np.arange(size)[::-1]]
        following = padded[part + np.arange(width)]
        following[:, 3 * size:] = 0
        products = _transform(_transform(blocks, root) * _transform(following, root) % PRIME, pow(root, -1, PRIME))
        distances = np.arange(nearest, 2 * size)
        products = products[:, size - 1 + distances] * pow(width, -1, PRIME) % PRIME
        there = part + distances
        differences = squares[part + size] - squares[part] + squares[np.minimum(there + size, len(padded))] - squares[there] - 2 * products
        block, distance = np.nonzero((differences == 0) & (there + size <= len(codes)))
        found.append((part[block, 0], distances[distance]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (starts, starts)


def _same(words: np.ndarray, first: int, period: int, step: int) -> int:
    """How many words from ``first`` on, in direction ``step``, equal the one a period later."""
    count, look = 0, 64
    last = len(words) - period - first if step > 0 else first + 1
    while count < last:
        look = min(2 * look, last - count)
        at = first + count if step > 0 else first - count - look + 1
        differ = np.flatnonzero(words[at:at + look] != words[at + period:at + period + look])
        if len(differ):
            return count + int(differ[0] if step > 0 else look - 1 - differ[-1])
        count += look
    return count


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs among word numbers: ``(start, length, period)``, by start and period.

    A run has at least 24 words and 3 repeats of its smallest period, and no neighbouring word continues it.
    """
    runs: dict[tuple[int, int], int] = {}
    if len(words) < LEAST_WORDS:
        return []
    # In a run every word comes again within a period, which rules out nearly all blocks of ordinary text.
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words))
    again[order[:-1]] = np.where(words[order[1:]] == words[order[:-1]], order[1:] - order[:-1], len(words))
    size, nearest = FIRST_BLOCK, 1
    slowest = again[:len(words) // size * size].reshape(-1, size).max(axis=1)
    while LEAST_REPEATS * nearest <= len(words) and len(slowest):
        starts = np.flatnonzero(slowest < 2 * size) * size
        # A longer period can't lie within a run of a shorter one.
        known = np.array(sorted((start, start + length) for start, length in runs)).reshape(-1, 2)
        ends = np.append(0, np.maximum.accumulate(known[:, 1]))
        covered = lambda: ends[np.searchsorted(known[:, 0], starts, side="right")]
        starts = starts[(starts + 3 * size > covered()) & (covered() < len(words))]
        if len(starts):
            codes = (words * 2654435761 >> 7) % min(251, isqrt(PRIME // size))
            starts, distances = recurrences(codes, starts, size, nearest)
            fresh = starts + size + distances > covered()
            starts, distances = starts[fresh], distances[fresh]
            reached: dict[int, int] = {}
            for start, period in zip(starts.tolist(), distances.tolist()):
                if start < reached.get(period, 0):
                    continue
                end = start + _same(words, start, period, 1) + period
                first = start - _same(words, start - 1, period, -1)
                reached[period] = end - period
                if end - first >= max(LEAST_WORDS, LEAST_REPEATS * period):
                    # Shorter periods come first, so the same stretch is known by its smallest one.
                    runs.setdefault((first, end - first), period)
        size, nearest = 2 * size, 2 * size
        slowest = slowest[:len(slowest) // 2 * 2].reshape(-1, 2).max(axis=1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every document (``doc_id``, ``text``) and take the repeats out.

    Words are what ASCII white space separates. Returns one row per row of ``docs``: ``doc_id``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``, the words joined by
    single spaces without those that only repeat a run's first period. A null text has no words. Repeated rows and
    null ids are treated like any other; other columns are ignored.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, collapsed = [], []
                for text in part.column(1):
                    words = (text.as_py() or "").encode().split()
                    runs = find_runs(pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64))
                    if runs:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    collapsed.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, run_type), pa.array(collapsed, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return with_package(docs).select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def most_repeats(runs: Column) -> Column:
    """Of an array of runs, the one that repeats its period most often; the first of equals, null without runs."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """How much every document repeats itself: its number of runs, the most repetitive one, and hashes of runs and collapsed text."""
    found = periodic_runs(docs).withColumn("most", most_repeats(F.col("runs")))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
