"""Token ids of a corpus as raw binary shards with constant-time access by document key.

A folder of token files holds, for each shard, ``<name>.ids`` (the ids of its documents in
ascending key order, one after another, as little-endian unsigned integers of 2 or 4 bytes)
and ``<name>.index`` (a minimal perfect hash from keys to slots, a fingerprint per slot, and
the place of each slot's documents in the payload). Shards cover separate key ranges.

Tasks write files under names of their own, so a retried or duplicated task never touches
another's; the manifest that ``write_token_files`` returns lists the files that count.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emplens.llm.encoding import text_encoder
from emplens.llm.key_index import KeyIndex
from emplens.llm.tables import documents, kept, tokenizer_path, with_package
from emplens.session import new_work_dir

#: Documents without a key are stored under this one.
NO_KEY = -2**63
#: Bytes that a reader fetches at once, unless one document is longer.
READ_BYTES = 8_000_000

_MANIFEST = "shard string, first_key bigint, documents bigint, tokens bigint"


def _write_index(store: fs.FileSystem, path: str, keys: np.ndarray, lengths: np.ndarray) -> None:
    """Store the hash of ``keys`` (ascending, repeats allowed) and where each key's documents lie."""
    distinct, first, repeats = np.unique(keys, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    slots = index.slots(distinct)
    first_document, count = np.empty_like(first), np.empty_like(repeats)
    first_document[slots], count[slots] = first, repeats
    arrays = {f"level{i}": bits for i, bits in enumerate(index.levels)}
    buffer = io.BytesIO()
    np.savez(buffer, fingerprints=index.fingerprints, first=first_document, count=count,
             starts=np.concatenate([[0], np.cumsum(lengths)]), **arrays)
    with store.open_output_stream(path) as out:
        out.write(buffer.getbuffer())


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, shards: int,
                      id_bytes: int = 2) -> DataFrame:
    """Encode documents (``doc_id``, ``text``), end each by ``end_id`` and write them in ascending key order.

    ``folder`` is a URI on storage that all executors share. Returns the manifest, one row per
    shard: its name, first key, and numbers of documents and ids. A null text is stored as
    ``end_id`` alone, a repeated key keeps all its documents, and an empty table writes nothing.
    """
    dtype = f"<u{id_bytes}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        store, base = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        keys, lengths, out = [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}.ids")
            keys.extend(batch.column(0).to_pylist())
            for text in batch.column(1):
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                out.write(np.append(ids, end_id).astype(dtype).tobytes())
                lengths.append(len(ids) + 1)
        if out is not None:
            out.close()
            _write_index(store, f"{base}/{name}.index", np.array(keys, np.int64), np.array(lengths, np.int64))
            yield pa.RecordBatch.from_pydict({"shard": [name], "first_key": [keys[0]], "documents": [len(keys)],
                                              "tokens": [sum(lengths)]})

    keyed = with_package(docs).select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("doc_id"), "text")
    ordered = keyed.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    return kept(ordered.mapInArrow(write, _MANIFEST))


class TokenShard:
    """Keyed access to one shard."""

    def __init__(self, folder: str, name: str, id_bytes: int = 2):
        store, base = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{base}/{name}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        levels = [index[f"level{i}"] for i in range(sum(k.startswith("level") for k in index))]
        self._index = KeyIndex(levels, index["fingerprints"])
        self._first, self._count, self._starts = index["first"], index["count"], index["starts"]
        self._payload = store.open_input_file(f"{base}/{name}.ids")
        self._dtype = np.dtype(f"<u{id_bytes}")

    def read(self, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each document stored under ``keys``: its key, its start in the shard and its ids."""
        slots = self._index.slots(keys)
        found = slots >= 0
        count = self._count[slots[found]]
        owner = np.repeat(keys[found], count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        which = np.repeat(self._first[slots[found]], count) + nth
        begin, end = self._starts[which], self._starts[which + 1]
        at, block = 0, np.empty(0, self._dtype)
        for key, b, e in zip(owner.tolist(), begin.tolist(), end.tolist()):
            if b < at or e > at + len(block):
                size = max((e - b) * self._dtype.itemsize, READ_BYTES)
                at, block = b, np.frombuffer(self._payload.read_at(size, b * self._dtype.itemsize), self._dtype)
            yield key, b, block[b - at:e - at]


def read_token_files(keys: DataFrame, manifest: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Look documents up by key (``doc_id``) and return where their ids start in the corpus and what they hold.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers), once for each document under a
    distinct key; keys that the files don't hold give nothing.
    """
    # The manifest has a row per shard, so its running sum and the list of ranges stay small.
    shards = manifest.withColumn("before", F.sum("tokens").over(
        Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1))).orderBy("first_key").collect()
    if not shards:
        return keys.sparkSession.createDataFrame([], "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    names, firsts = [s["shard"] for s in shards], np.array([s["first_key"] for s in shards], np.int64)
    before = [s["before"] or 0 for s in shards]

    def shard_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id = batch.column(0).to_numpy()
            shard = np.maximum(np.searchsorted(firsts, doc_id, side="right") - 1, 0)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), batch.column(0)], names=["shard", "doc_id"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, files = -1, None
        for batch in batches:
            shard, doc_id = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for number in np.unique(shard).tolist():
                if number != opened:
                    opened, files = number, TokenShard(folder, names[number], id_bytes)
                rows = [(key, before[number] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for key, start, ids in files.read(doc_id[shard == number])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    wanted = keys.select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("doc_id")).distinct()
    by_shard = (wanted.mapInArrow(shard_of, "shard int, doc_id bigint")
                .repartition(len(names), "shard").sortWithinPartitions("shard", "doc_id"))
    return by_shard.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus as token files and read every document back by its key."""
    docs = documents(spark, root)
    folder = new_work_dir(spark, "token-files")
    # As many shards as the table has input splits, so that their size is the same for any corpus.
    shards = max(1, docs.rdd.getNumPartitions())
    manifest = write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), folder, 0, shards)
    return read_token_files(docs, manifest, folder)
