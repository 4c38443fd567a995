"""Near-copy detection by a chosen-path set similarity join.

A document is the set of its word shingles, and a sketch holds the smallest hash of that set
under each of many hash functions. Trees split the documents recursively: a node selects two
of the hash functions, and each document follows both of its values there to child nodes, so
similar documents stay together on some path. Nodes that have become small enough are
compared exhaustively by sketch. Independent trees find what one misses: a pair at the
threshold is lost with a probability of a few in a million.

Documents whose sketches are linked form candidate clusters, which then meet once with their
full shingle sets: only links confirmed on these count. What a large cluster leaves unlinked is
divided further by the rare shingles that similar sets must share, and meets in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.tables import documents, kept, with_package
from emplens.operators.components import connected_components

TOKENS = 64
TREES = 4
#: Nodes up to this size are compared exhaustively; larger ones are split further.
NODE_DOCUMENTS = 2000
#: Splits after which a node's documents are taken for candidates as they are.
MAX_SPLITS = 4
#: Clusters of more documents meet in blocks of about this size.
BLOCK_DOCUMENTS = 3000
#: Documents of a large cluster that every one of its blocks holds.
PIVOTS = 16
#: Documents of large clusters that tell which shingles are common there.
SAMPLED_DOCUMENTS = 1000
#: How far below the threshold (in hundredths) a sketch may estimate the similarity of candidates.
MARGIN = 20

_MULTIPLIER = 0xD6E8FEB86659FD93
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _SPREAD
    return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


class Shingles:
    """Hashes the word shingles of texts; keeps the powers that its running sums need."""

    def __init__(self, width: int):
        self.width = width
        self._powers = self._inverses = np.ones(1, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the shingles of ``width`` words; fewer words make one shingle."""
        text = b" " + (text or "").encode().lower() + b" "
        letters = np.frombuffer(text, np.uint8)
        space = (letters == 32) | (letters >= 9) & (letters <= 13)
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not len(edges):
            return np.empty(0, np.uint64)
        if len(self._powers) <= len(letters):
            self._powers = np.cumprod(np.full(2 * len(letters), _MULTIPLIER, np.uint64))
            self._inverses = np.cumprod(np.full(2 * len(letters), _INVERSE, np.uint64))
        # A word's hash is a difference of running sums, freed of the power of its place.
        sums = np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * self._powers[:len(letters)])
        first, last = edges[::2], edges[1::2]
        words = _mix((sums[last - 1] - sums[first - 1]) * self._inverses[first])
        size = min(self.width, len(words))
        hashes = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            hashes = _mix(hashes + words[k:len(words) - size + 1 + k])
        return np.unique(hashes)


def _sketch(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each hash function, as 32 bits."""
    least = np.full(len(multipliers), 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[at:at + 4096] * multipliers[:, None]).min(axis=1))
    return (_mix(least) >> np.uint64(32)).astype(np.uint32)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets) and ``sketch`` of every document; without words there is no sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        multipliers = np.random.default_rng(1).integers(0, 2**63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = shingles(text.as_py())
                same = hashes.sum(dtype=np.uint64).tobytes() + _mix(hashes).sum(dtype=np.uint64).tobytes()
                rows.append((doc_id, len(hashes), same, _sketch(hashes, multipliers).tobytes() if len(hashes) else None))
            if rows:
                types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "n_shingles", "same", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, same binary, sketch binary")


def link_groups(rows: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among ``rows``, without listing every pair.

    ``linked(row, others)`` tells which of ``others`` are linked with ``row``. Rows already reached
    need no comparison with each other, so a group of near copies takes little more than one pass.
    """
    left = rows
    while len(left):
        reached, left = [int(left[0])], left[1:]
        centre = reached[0]
        while reached and len(left):
            found = linked(reached.pop(), left)
            for row in left[found].tolist():
                yield centre, row
                reached.append(row)
            left = left[~found]


def _split(path: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """The two child nodes that each document goes to: two hash functions that its node selects, and its values there."""
    functions = np.arange(TOKENS, dtype=np.uint64)
    selected = np.argpartition(_mix(path[:, None] + functions * _SPREAD), 2, axis=1)[:, :2]
    values = np.take_along_axis(sketches, selected, axis=1).astype(np.uint64)
    return _mix(path[:, None] ^ _mix(values | selected.astype(np.uint64) << np.uint64(32)))


def _split_rows(rows: DataFrame, trees: int) -> DataFrame:
    """Send documents (``doc_id``, ``sketch``, ``path``; at first without a path) to their child nodes.

    Each row keeps one byte of every sketch value, which is enough to estimate similarities.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, TOKENS)
            brief = pa.array([row.tobytes() for row in (sketches & 255).astype(np.uint8)], pa.binary())
            known = batch.column(2).to_numpy().view(np.uint64) if batch.num_columns > 2 else None
            for tree in range(trees if known is None else 1):
                path = np.full(len(sketches), tree, np.uint64) if known is None else known
                for child in _split(path, sketches).T:
                    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(child).view(np.int64)), batch.column(0), brief],
                                                     names=["path", "doc_id", "brief"])

    return rows.mapInArrow(run, "path bigint, doc_id bigint, brief binary")


def candidate_links(sketches: DataFrame, least_similarity: int, node_documents: int = NODE_DOCUMENTS,
                    trees: int = TREES) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents (``doc_id``, ``sketch``) whose sketches look similar enough."""
    estimate = (least_similarity - MARGIN) / 100

    def compare(node: pa.Table) -> pa.Table:
        ids = node["doc_id"].to_numpy()
        brief = np.frombuffer(b"".join(node["brief"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        links = list(link_groups(np.arange(len(ids)), lambda row, others: (brief[others] == brief[row]).mean(axis=1) >= estimate))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    rows, links = _split_rows(sketches.select("doc_id", "sketch"), trees), []
    for _ in range(MAX_SPLITS):
        sizes = kept(rows.groupBy("path").agg(F.count("*").alias("documents")).where("documents > 1"))
        small = F.col("documents") <= node_documents
        links.append(rows.join(sizes.where(small), "path").select("path", "doc_id", "brief")
                     .groupBy("path").applyInArrow(compare, "a bigint, b bigint"))
        large = rows.join(sizes.where(~small), "path").select("path", "doc_id")
        if sizes.where(~small).isEmpty():
            break
        rows = _split_rows(kept(large.join(sketches, "doc_id").select("doc_id", "sketch", "path")), trees)
    else:
        # What still lies together after so many equal values is one candidate group.
        first = large.groupBy("path").agg(F.min("doc_id").alias("b"))
        links.append(large.join(first, "path").select(F.col("doc_id").alias("a"), "b"))
    result = links[0]
    for more in links[1:]:
        result = result.unionByName(more)
    return result


def confirmed_links(docs: DataFrame, placed: DataFrame, width: int, least_similarity: int) -> DataFrame:
    """Links (``a``, ``b``) between documents that are similar enough by their full shingle sets.

    ``placed`` has ``doc_id``, ``cluster`` and ``blocks``; documents that share a block of a cluster are compared.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = pa.array([shingles(text.as_py()).tobytes() for text in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), sets, part.column(2), part.column(3)],
                                                 names=["doc_id", "shingles", "cluster", "blocks"])

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids, sets = block["doc_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))

        def linked(row: int, others: np.ndarray) -> np.ndarray:
            found = np.zeros(len(others), bool)
            near = np.flatnonzero(100 * np.minimum(sizes[others], sizes[row]) >= least_similarity * np.maximum(sizes[others], sizes[row]))
            for at in range(0, len(near), 500):
                part = near[at:at + 500]
                n = sizes[others[part]]
                shingles = np.concatenate([sets[other] for other in others[part]])
                place = np.minimum(np.searchsorted(sets[row], shingles), sizes[row] - 1)
                common = np.add.reduceat((sets[row][place] == shingles).astype(np.int64), np.cumsum(n) - n)
                found[part] = 100 * common >= least_similarity * (n + sizes[row] - common)
            return found

        a, b = np.array(list(link_groups(np.arange(len(ids)), linked)), np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return (docs.select("doc_id", "text").join(placed, "doc_id").select("doc_id", "text", "cluster", "blocks")
            .mapInArrow(hashed, "doc_id bigint, shingles binary, cluster bigint, blocks array<int>")
            .select("doc_id", "shingles", "cluster", F.explode("blocks").alias("block"))
            .groupBy("cluster", "block").applyInArrow(compare, "a bigint, b bigint"))


def rare_shingle_links(docs: DataFrame, grouped: DataFrame, width: int, least_similarity: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all components with documents that may be similar enough.

    ``grouped`` has ``doc_id``, ``cluster`` and ``component``. With all shingles in one order, the first one that two
    similar sets share lies near the start of both: within the part that the larger set may lack, and
    within an even shorter part of the smaller set. Rare shingles come first, so pages that only have a
    template in common are not linked. The order is free, so a sample is enough to tell what is rare.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(shingles(text.as_py()).view(np.int64))], names=["shingle"])

    texts = docs.join(grouped, "doc_id").select("text", "cluster", "component")
    sample = grouped.orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id").limit(SAMPLED_DOCUMENTS).select("doc_id")
    counts = (docs.join(F.broadcast(sample), "doc_id").select("text").mapInArrow(shingled, "shingle bigint")
              .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow())
    common, times = counts["shingle"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    by_hash = np.argsort(common)
    common, times = np.append(common[by_hash], np.uint64(2**64 - 1)), np.append(times[by_hash], 0)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in batches:
            for text, cluster, component in zip(*batch.columns):
                hashes = shingles(text.as_py())
                place, size = np.searchsorted(common, hashes), len(hashes)
                rarest_first = hashes[np.lexsort((hashes, np.where(common[place] == hashes, times[place], 0)))]
                as_larger = size + 1 - -(-least_similarity * size // 100)
                as_smaller = size + 1 - -(-2 * least_similarity * size // (100 + least_similarity))
                # Only documents of one cluster can be linked.
                own = _mix(rarest_first[:as_larger] ^ _mix(np.array([cluster.as_py()], np.int64).view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(np.full(len(own), component.as_py())),
                                                  pa.array(np.arange(len(own)) < as_smaller)], names=["shingle", "component", "smaller"])

    first = kept(texts.mapInArrow(first_shingles, "shingle bigint, component bigint, smaller boolean")
                 .groupBy("shingle", "component").agg(F.max("smaller").alias("smaller")))
    shared = (first.groupBy("shingle").agg(F.min("component").alias("b"), F.max("smaller").alias("smaller"), F.count("*").alias("n"))
              .where("smaller and n > 1").select("shingle", "b"))
    return first.join(shared, "shingle").select(F.col("component").alias("a"), "b")


def bounded_blocks(grouped: DataFrame, block_documents: int) -> DataFrame:
    """``blocks`` of about ``block_documents`` at most, in which all documents of different components of a cluster meet.

    ``grouped`` has ``doc_id``, ``cluster`` and ``component``. Documents of the largest component need not meet each other.
    """
    main = (grouped.groupBy("cluster", "component").agg(F.count("*").alias("n"))
            .groupBy("cluster").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("documents"), F.max("n").alias("linked")))
    # A block joins one part of the documents outside the main component with one part of the whole cluster.
    parts = lambda documents: F.when(F.col("documents") <= block_documents, 1).otherwise(
        F.greatest(F.lit(1), F.ceil(2 * documents / block_documents))).cast("int")
    part = lambda seed, of: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(of)).cast("int")
    placed = (grouped.join(main, "cluster").withColumns({"outer": parts(F.col("documents") - F.col("linked")), "all": parts(F.col("documents"))})
              .withColumns({"own_outer": part(3, "outer"), "own": part(4, "all")}))
    blocks_with = lambda last: F.transform(F.sequence(F.lit(0), last), lambda outer: outer * F.col("all") + F.col("own"))
    outside = F.array_union(
        F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda own: F.col("own_outer") * F.col("all") + own), blocks_with(F.col("own_outer")))
    return placed.select("doc_id", "cluster", F.when(
        F.col("component") == F.col("main"), blocks_with(F.col("outer") - 1)).otherwise(outside).alias("blocks"))


def near_copies(docs: DataFrame, width: int = 5, least_similarity: int = 80, node_documents: int = NODE_DOCUMENTS,
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Group documents (``doc_id``, ``text``) connected by near copies.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``least_similarity`` hundredths. Returns one row per ``doc_id``: ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable) and ``kept`` (whether that is its own). Documents without words have no
    shingles and stay alone; of rows repeating a ``doc_id`` one counts, and null ones take no part.
    """
    docs = with_package(docs).where("doc_id is not null").select("doc_id", "text")
    sketches = kept(sketch_documents(docs, width).dropDuplicates(["doc_id"]))
    # Equal sets are one document from here on.
    same = kept(sketches.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first")))
    distinct = sketches.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    clusters = kept(connected_components(candidate_links(distinct, least_similarity, node_documents))
                    .withColumnsRenamed({"node": "doc_id", "component": "cluster"}))

    blocks = F.ceil(F.col("documents") / block_documents).cast("int")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("documents")).withColumn(
        "blocks", F.when(F.col("documents") > block_documents, blocks).otherwise(1))
    members = kept(clusters.join(sizes, "cluster"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    pivot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("documents")) < PIVOTS
    placed = members.select("doc_id", "cluster", F.when(pivot, all_blocks).otherwise(own_block).alias("blocks"))
    links = kept(confirmed_links(docs, placed, width, least_similarity))
    groups = kept(connected_components(links))
    if not members.where("blocks > 1").isEmpty():
        # Of a cluster of several blocks, what may be linked but isn't yet meets again.
        grouped = kept(members.where("blocks > 1").select("doc_id", "cluster").join(
            groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
        narrower = connected_components(rare_shingle_links(docs, grouped, width, least_similarity)).select(
            F.col("node").alias("component"), F.col("component").alias("cluster"))
        again = bounded_blocks(grouped.drop("cluster").join(narrower, "component"), block_documents)
        groups = connected_components(links.unionByName(confirmed_links(docs, again, width, least_similarity)))

    return (sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
            .join(same, "same", "left")
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    return near_copies(documents(spark, root), width=3, least_similarity=85)
