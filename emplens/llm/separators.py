"""Token counts of documents in flat token files that carry no index.

A flat file is nothing but ids, with one end-of-document id after each document. Blocks of
the files are scanned in parallel for that id. A document can begin many blocks before it
ends, so a first scan notes how many documents end in each block and where the last one
does, a prefix scan over these notes carries both to the blocks that follow, and a second
scan then numbers and measures every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emplens.llm.tables import with_package

BLOCK_IDS = 4_000_000


def _separators(path: str, block: int, block_ids: int, id_bytes: int, end_id: int) -> tuple[np.ndarray, int]:
    """Positions in the file just after each end id of a block, and the position where the block ends."""
    store, base = fs.FileSystem.from_uri(path)
    with store.open_input_file(base) as file:
        ids = np.frombuffer(file.read_at(block_ids * id_bytes, block * block_ids * id_bytes), f"<u{id_bytes}")
    first = block * block_ids
    return first + np.flatnonzero(ids == end_id) + 1, first + len(ids)


def document_token_counts(files: DataFrame, end_id: int, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Count the tokens of every document in flat token files.

    ``files`` has one row per file: ``file``, a URI that all executors can open, and ``ids``, how
    many ids it holds. Returns ``file``, ``document`` (from 0, in file order), ``start`` (ids before
    it in the file), ``n_tokens`` (with the end id) and ``ended``, which is false only for ids after
    the last end id of a file. An empty file has no documents.
    """
    last_block = F.floor((F.col("ids") - 1) / block_ids).cast("int")
    blocks = (with_package(files).where("ids > 0")
              .select("file", "ids", F.explode(F.sequence(F.lit(0), last_block)).alias("block"))
              .repartition("file", "block"))

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                ends, _ = _separators(row["file"], row["block"], block_ids, id_bytes, end_id)
                row |= {"ends": len(ends), "last_end": int(ends[-1]) if len(ends) else None}
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("file", pa.string()), ("ids", pa.int64()), ("block", pa.int32()), ("ends", pa.int64()),
                     ("last_end", pa.int64())]))

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.mapInArrow(note, "file string, ids bigint, block int, ends bigint, last_end bigint")
               .select("file", "ids", "block", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("documents"),
                       F.coalesce(F.max("last_end").over(earlier), F.lit(0)).alias("begin"))
               .repartition("file", "block"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends, block_end = _separators(row["file"], row["block"], block_ids, id_bytes, end_id)
                n_ended = len(ends)
                if block_end == row["ids"] and (ends[-1] if n_ended else row["begin"]) < block_end:
                    ends = np.append(ends, block_end)
                starts = np.concatenate([[row["begin"]], ends[:-1]]).astype(np.int64)[:len(ends)]
                if len(ends):
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([row["file"]] * len(ends)), "document": row["documents"] + np.arange(len(ends)),
                        "start": starts, "n_tokens": ends - starts, "ended": np.arange(len(ends)) < n_ended})

    return carried.mapInArrow(measure, "file string, document bigint, start bigint, n_tokens bigint, ended boolean")
