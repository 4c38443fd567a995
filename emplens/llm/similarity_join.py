"""An exact similarity join of documents by their word n-grams, with prefix filtering.

All n-grams are put in one order, rare ones first. Two sets that are similar enough then share one
among the first few of both, their prefixes, so only documents that meet there are compared. Most
pairs fall to cheap bounds before that: sizes too different (length filter), too little left after
the shared n-gram (positional filter), or too many differences in a short summary of what the sets
hold (suffix filter). The others are verified on the full sets, each pair once.

Most documents resemble no other. They are told by n-grams that nobody else has: when a quarter of
the n-grams already holds more of those than the threshold allows, the rest is never counted.

The result are groups, not pairs, so members of a large group are first compared with a few
centres; after that only documents of different groups still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.near_copies import Shingles
from emplens.llm.tables import documents, kept, with_package
from emplens.operators.components import connected_components
from emplens.session import staged

#: Hashes below this belong to the quarter of all n-grams that is counted first.
FIRST_PART = np.uint64(2**62)
#: 64-bit words that summarise a set: each n-gram flips one bit.
MARKS = 4
#: Documents with one n-gram in their prefixes that meet in one block.
BLOCK_DOCUMENTS = 2000


def _fingerprint(hashes: np.ndarray) -> int:
    """A number that, with the size, identifies a set of hashes."""
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return int((mixed ^ mixed >> np.uint64(29)).sum(dtype=np.uint64).view(np.int64))


def ngram_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``size`` and ``print`` of the n-gram set of each row; equal sets have equal prints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in batches:
            sets = [(len(hashes), _fingerprint(hashes)) for hashes in (shingles(text.as_py()) for text in batch.column(1))]
            sizes, prints = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), pa.array(prints, pa.int64())],
                                             names=["doc_id", "size", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, size int, print bigint")


def ngram_rows(docs: DataFrame, width: int, first_part: bool = False) -> DataFrame:
    """One row per n-gram of each document (``doc_id``, ``text``, and the ``print`` that its set must have to count): ``ngram``, ``doc_id``, ``size``.

    Of the first part only, rows hold ``ngram`` and ``print``, and ``docs`` needs nothing but ``text``.
    """
    named = not first_part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, found, keys, sizes = batch.slice(at, 200), [], [], []
                for row, text in enumerate(part.column(0)):
                    hashes = shingles(text.as_py())
                    own = _fingerprint(hashes)
                    if named and own != part.column(2)[row].as_py():
                        continue
                    found.append(hashes if named else hashes[:np.searchsorted(hashes, FIRST_PART)])
                    keys.append(part.column(1)[row].as_py() if named else own)
                    sizes.append(len(hashes))
                if found:
                    times = list(map(len, found))
                    columns = [np.concatenate(found).view(np.int64), np.repeat(np.array(keys, np.int64), times),
                               np.repeat(np.array(sizes, np.int32), times)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns[:len(names)])), names=names)

    names = ["ngram", "doc_id", "size"] if named else ["ngram", "print"]
    return docs.select("text", *(["doc_id", "print"] if named else [])).mapInArrow(
        run, "ngram bigint, doc_id bigint, size int" if named else "ngram bigint, print bigint")


def _allowed(size: Column, least: int) -> Column:
    """How many n-grams of a set of ``size`` a similar set may lack."""
    return F.floor(size * (100 - least) / F.lit(100.0) + 1e-9)


def rare_first_profiles(docs: DataFrame, sets: DataFrame, width: int, least: int) -> DataFrame:
    """The n-grams of all documents that may resemble another one, rare ones first.

    ``sets`` has ``doc_id``, ``size`` and ``print``, one row per distinct set. Returns ``doc_id``, ``size``, ``own`` (n-grams
    that no other document here has; they come first) and ``shared``, the others in order.
    """
    owned = (ngram_rows(docs, width, first_part=True).groupBy("ngram")
             .agg(F.min("print").alias("print"), F.max("print").alias("other")).where("print = other")
             .groupBy("print").agg(F.count("*").alias("own")))
    left = kept(sets.join(owned, "print", "left").where(F.coalesce("own", F.lit(0)) <= _allowed(F.col("size"), least)))
    # Parquet holds these narrow rows in far less space than a checkpoint.
    rows = staged(ngram_rows(docs.join(left.select("doc_id", "print"), "doc_id"), width), "ngrams")
    times = rows.groupBy("ngram").agg(F.count("*").alias("times")).where("times > 1")
    # A document's own n-grams are few, so its row stays as small as its text.
    shared = rows.join(times, "ngram").groupBy("doc_id", "size").agg(F.sort_array(F.collect_set(F.struct("times", "ngram"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    return shared.select("doc_id", "size", own.alias("own"), F.col("shared.ngram").alias("shared")).where(own <= _allowed(F.col("size"), least))


def _prefixes(profiles: DataFrame, least: int) -> DataFrame:
    """A row for every shared n-gram in the prefix of each document, with its ``place`` and the summary of the set."""
    marks = [F.aggregate(F.filter("shared", lambda x: F.shiftrightunsigned(x, 6) % MARKS == i), F.lit(0).cast("long"),
                         lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), (x % 64 + 64).cast("int") % 64)))
             .alias(f"mark{i}") for i in range(MARKS)]
    prefix = F.slice("shared", F.lit(1), (_allowed(F.col("size"), least) + 1 - F.col("own")).cast("int"))
    rows = profiles.select("doc_id", "size", "own", *marks, prefix.alias("prefix")).select(
        "*", F.posexplode("prefix").alias("place", "ngram")).drop("prefix")
    return rows.withColumn("place", F.col("place") + F.col("own"))


def _may_be_similar(a: str, b: str, least: int) -> Column:
    """Length, positional and suffix filters on two prefix rows with a common n-gram; none drops a similar pair."""
    of = lambda side, name: F.col(f"{side}.{name}")
    both = of(a, "size") + of(b, "size")
    common = F.ceil(both * least / F.lit(100.0 + least) - 1e-9)
    differing = reduce(Column.__add__, (F.bit_count(of(a, f"mark{i}").bitwiseXOR(of(b, f"mark{i}"))) for i in range(MARKS)))
    return ((100 * F.least(of(a, "size"), of(b, "size")) >= least * F.greatest(of(a, "size"), of(b, "size")))
            & (F.least(of(a, "size") - of(a, "place"), of(b, "size") - of(b, "place")) >= common)
            & (of(a, "own") + of(b, "own") + differing <= both - 2 * common))


def _verified(pairs: DataFrame, profiles: DataFrame, least: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough; n-grams that are not shared can't be common."""
    of = lambda name: profiles.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shared").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(
        100 * common >= least * (F.col("size_a") + F.col("size_b") - common)).select("a", "b")


def similar_groups(profiles: DataFrame, least: int, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``node`` and ``component`` of all documents of ``profiles`` (stored) that are linked with another one."""
    rows, tried, links = kept(_prefixes(profiles, least)), None, None
    ordered = lambda a, b: (F.least(f"{a}.doc_id", f"{b}.doc_id").alias("a"), F.greatest(f"{a}.doc_id", f"{b}.doc_id").alias("b"))
    groups = rows.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)
    for centres in (1, 2, 3, 0):
        placed = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        # Where only one group has an n-gram in its prefixes, nothing is left to compare.
        largest = (placed.groupBy("ngram", "component").agg(F.count("*").alias("n"))
                   .groupBy("ngram").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("groups"))
                   .where("groups > 1").drop("groups"))
        placed = kept(placed.join(largest, "ngram"))
        outside = placed.where("component != largest")
        if centres:
            # At first the document closest to what all have in common, then others.
            first = F.col("own") if centres == 1 else F.xxhash64("doc_id", F.lit(centres))
            outside = outside.groupBy("ngram").agg(F.min_by(F.struct(*outside.columns), F.struct(first, "doc_id")).alias("row")).select("row.*")
            meet = F.col("x.ngram") == F.col("y.ngram")
            pairs = outside.alias("x").join(placed.alias("y"), meet)
        else:
            blocks = F.ceil(F.col("n") / block_documents).cast("int")
            own, every = F.pmod(F.xxhash64("doc_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
            x = outside.withColumn("row", own).select("*", every.alias("column"))
            y = placed.withColumn("column", own).select("*", every.alias("row"))
            pairs = x.alias("x").join(y.alias("y"), reduce(Column.__and__, (F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("ngram", "row", "column"))))
        pairs = pairs.where((F.col("x.component") != F.col("y.component")) & _may_be_similar("x", "y", least)).select(*ordered("x", "y")).distinct()
        pairs = kept(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        found = kept(_verified(pairs, profiles, least))
        tried, links = (pairs, found) if tried is None else (tried.unionByName(pairs), links.unionByName(found))
        if not found.isEmpty():
            groups = kept(connected_components(links))
    return groups


def similar_documents(docs: DataFrame, width: int = 5, least_similarity: int = 80, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Group documents (``doc_id``, ``text``) connected by similar sets of ``width``-word n-grams.

    Two documents are linked if the Jaccard similarity of their sets is at least ``least_similarity`` hundredths; no
    such link is missed. Returns one row per ``doc_id``: ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable.
    Documents without words have no n-grams and stay alone. Of rows repeating a ``doc_id`` one counts, always the same;
    null ids take no part, and other columns are ignored.
    """
    docs = with_package(docs).where("doc_id is not null").select("doc_id", "text")
    sets = kept(ngram_sets(docs, width).groupBy("doc_id").agg(F.min(F.struct("size", "print")).alias("set")).select("doc_id", "set.*"))
    # Equal sets are one document from here on.
    distinct = kept(sets.where("size > 0").groupBy("size", "print").agg(F.min("doc_id").alias("doc_id")))
    profiles = kept(rare_first_profiles(docs, distinct, width, least_similarity))
    groups = similar_groups(profiles, least_similarity, block_documents)
    first = distinct.withColumnRenamed("doc_id", "node").join(groups, "node", "left").select(
        "size", "print", F.coalesce("component", "node").alias("component"))
    return sets.join(first, ["size", "print"], "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def joined_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 of 100 three-word n-grams."""
    return similar_documents(documents(spark, root), width=3, least_similarity=90)
