"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Packing is bulk-synchronous. Documents are dealt by hash to shards that each see the same
mix of lengths. In every round a shard sorts its documents and the gaps of its sequences by
size, one sweep finds for each gap the largest document that fits, gaps that want the same
document take successive ones by rank, and the gaps shrink; rounds repeat until nothing is
left. What shards leave in poorly filled sequences goes on to the next superstep, which deals it
to as few new shards as can hold it, until one shard packs the last or no sequence is saved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.encoding import text_encoder
from emplens.llm.tables import documents, kept, tokenizer_path, with_package

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed by one task; larger shards fill no better, smaller ones leave more for the next superstep.
SHARD_PIECES = 100_000
#: Later supersteps, which have the remainders, pack so many times as many pieces in a task.
REMAINDER_SHARDS = 8

_PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Encode documents (``doc_id``, ``text``), append ``end_id`` and cut each into pieces of at most ``capacity`` ids.

    A null or empty text is a piece holding ``end_id`` alone. ``with_ids`` adds the ids of each
    piece as a binary column of little-endian unsigned 32-bit integers. Repeated rows count each
    time; other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = _PIECE_COLUMNS + (", ids binary" if with_ids else "")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:6 if with_ids else 5])
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = [pa.array(column, type=kind) for column, kind in zip(zip(*rows), types)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=names[:len(columns)])

    return with_package(docs).select("doc_id", "text").mapInArrow(encode, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` (each from 1 to ``capacity``) into sequences; return each one's sequence and offset there."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    gaps, owners, opened = np.empty(0, np.int64), np.empty(0, np.int64), 0
    by_length = np.argsort(lengths, kind="stable")
    least = capacity
    while len(by_length):
        # Larger documents go first, so that small ones are left to fill what remains open.
        least = -(-least * 3 // 4) if least > 4 else 1
        first_due = np.searchsorted(lengths[by_length], least)
        by_length, due = by_length[:first_due], by_length[first_due:]
        while len(due):
            sizes = lengths[due]
            largest_first = np.argsort(-gaps, kind="stable")
            gaps, owners = gaps[largest_first], owners[largest_first]
            # For each gap: how many due documents fit. A gap whose document is taken by a
            # larger gap moves on to the next smaller one.
            rank = np.arange(len(gaps))
            chosen = np.minimum.accumulate(np.searchsorted(sizes, gaps, side="right") + rank) - rank - 1
            into = np.flatnonzero(chosen >= 0)
            if not len(into):
                # Nothing fits: open the fewest further sequences that could hold the due ones.
                fresh = -(-int(sizes.sum()) // capacity)
                gaps = np.append(gaps, np.full(fresh, capacity))
                owners = np.append(owners, np.arange(opened, opened + fresh))
                opened += fresh
                continue
            taken = chosen[into]
            sequence[due[taken]] = owners[into]
            offset[due[taken]] = capacity - gaps[into]
            gaps[into] -= sizes[taken]
            due = np.delete(due, taken)
            gaps, owners = gaps[gaps > 0], owners[gaps > 0]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id``, ``offset`` to pieces (``doc_id``, ``piece``, ``length`` and others).

    Every piece is placed exactly once, pieces of a sequence follow each other without gaps from
    offset 0, and no sequence exceeds ``capacity``. An empty table gives an empty result.
    ``pieces`` is read several times and should be stored.
    """
    columns = pieces.columns
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long").add("gap", "long")
    waiting, placed, superstep = pieces, [], 0
    count, sequences = pieces.count(), float("inf")
    while count:
        first_id, shards = superstep << 56, -(-count // (shard_pieces * (REMAINDER_SHARDS if superstep else 1)))

        def pack(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            # In whatever order rows arrive, a task that runs again must place them alike.
            rows = rows.sort_values(["doc_id", "piece", "length"])
            sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
            used = np.bincount(sequence, weights=rows["length"])
            return rows[columns].assign(sequence_id=first_id + (int(shard[0]) << 32) + sequence, offset=offset,
                                        gap=capacity - used[sequence].astype(np.int64))

        shard = F.pmod(F.xxhash64("doc_id", "piece", F.lit(superstep)), F.lit(shards))
        packed = kept(waiting.withColumn("shard", shard).groupBy("shard").applyInPandas(pack, schema))
        # Sequences with a hundredth or more left open are packed again with those of other shards.
        open_again = F.col("gap") * 100 >= capacity
        first = F.col("offset") == 0
        made, left, count = packed.agg(F.count_if(first), F.count_if(first & open_again), F.count_if(open_again)).first()
        if shards == 1 or made >= sequences:
            placed.append(packed)
            break
        placed.append(packed.where(~open_again))
        waiting, sequences, superstep = packed.where(open_again).select(columns), left, superstep + 1
    if not placed:
        return pieces.sparkSession.createDataFrame([], schema).drop("gap")
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result.drop("gap")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document, encoded and ended by one id, in as few sequences as best fit finds.

    Only documents longer than ``capacity`` are cut. See ``token_pieces`` and ``pack_pieces``.
    """
    return pack_pieces(kept(token_pieces(docs, tokenizer, capacity)), capacity)


def packed_tokens(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) and return the token ids of every placed piece.

    Columns are ``sequence_id``, ``offset``, ``doc_id``, ``piece`` and ``ids``. Every row of ``docs`` is packed once, rows without an id
    and repeated ones included. Encoding again costs less than carrying all ids through the packing.
    """
    # Rows alike in id and text have one key: they are encoded once and fill the places of all of them.
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    places = pack_documents(keyed.select(F.col("key").alias("doc_id"), "text"), tokenizer, capacity)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                            ("ids", pa.list_(pa.int32()))])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            rows, size = [], 0
            for doc_id, text, pieces in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.append(np.frombuffer(encoder.encode(text.as_py()), "<u4"), end_id).astype(np.int32)
                rows += [(p["sequence_id"], p["offset"], doc_id, p["piece"], ids[p["start"]:p["start"] + p["length"]]) for p in pieces]
                size += len(ids)
                if size > 2_000_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    pieces = places.groupBy(F.col("doc_id").alias("key")).agg(F.collect_list(F.struct("piece", "start", "length", "sequence_id", "offset")).alias("pieces"))
    return with_package(keyed).dropDuplicates(["key"]).join(pieces, "key").select("doc_id", "text", "pieces").mapInArrow(
        encode, "sequence_id bigint, offset bigint, doc_id bigint, piece int, ids array<int>")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(documents(spark, root), tokenizer_path("word_bpe_49k.json"))
