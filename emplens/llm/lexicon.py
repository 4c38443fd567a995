"""Encoding and decoding with a lexicon of frequent words as a minimal acyclic transducer.

The corpus's most frequent words are encoded once and compiled into an automaton whose
states are shared between words with equal endings. Walking a word's bytes adds up the
number of smaller words, which is the word's number and so the place of its token ids. The
automaton is one file that workers map into memory, so all workers of a machine share it.
Words that it lacks are merged by the tokenizer itself, so the ids are exact for any text.
"""

from __future__ import annotations

import mmap
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.encoding import TextEncoder
from emplens.llm.tables import documents, kept, most_frequent, tokenizer_path, with_package
from emplens.session import new_work_dir

LEXICON_WORDS = 50_000
#: A task hands its results on once they hold so many bytes.
BATCH_BYTES = 8_000_000


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """The automaton of ``entries`` (word to ids as unsigned 32-bit integers), ready to be mapped into memory.

    Layout: four unsigned 32-bit counts (states, edges, words, ids), then unsigned 32-bit arrays:
    per state its first edge and whether a word ends there, per edge its target and the number of
    smaller words, per word the end of its ids, all ids; last, one byte per edge, its label.
    """
    words = sorted((word.encode(), ids) for word, ids in entries.items())
    register: dict[tuple, int] = {}
    open_states: list[list] = [[False, []]]

    def close(depth: int, word: bytes) -> None:
        """Give the states of ``word`` below ``depth`` their final numbers, reusing equal ones."""
        while len(open_states) > depth + 1:
            ends, edges = open_states.pop()
            number = register.setdefault((ends, tuple(edges)), len(register))
            open_states[-1][1].append((word[len(open_states) - 1], number))

    last = b""
    for word, _ in words:
        shared = len(commonprefix([last, word]))
        close(shared, last)
        open_states.extend([False, []] for _ in word[shared:])
        open_states[-1][0] = True
        last = word
    close(0, last)
    ends, edges = open_states[0]
    # The root is always the last state, even where an equal one exists.
    states = [*register, (ends, tuple(edges))]

    first, final, target, smaller, labels, size = array("I", [0]), array("I"), array("I"), array("I"), bytearray(), []
    for ends, edges in states:
        reached = int(ends)
        for label, child in edges:
            labels.append(label)
            target.append(child)
            smaller.append(reached)
            reached += size[child]
        size.append(reached)
        final.append(ends)
        first.append(len(labels))
    id_ends, ids = array("I", [0]), bytearray()
    for _, word_ids in words:
        ids += word_ids
        id_ends.append(len(ids) // 4)
    counts = array("I", [len(states), len(labels), len(words), len(ids) // 4])
    return b"".join([counts.tobytes(), first.tobytes(), final.tobytes(), target.tobytes(), smaller.tobytes(),
                     id_ends.tobytes(), bytes(ids), bytes(labels)])


class Lexicon:
    """A compiled lexicon, mapped into memory from a file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, edges, words, ids = memoryview(self._map)[:16].cast("I")
        at, parts = 16, []
        for length in (states + 1, states, edges, edges, words + 1, ids):
            parts.append(memoryview(self._map)[at:at + 4 * length].cast("I"))
            at += 4 * length
        self._first, self._final, self._target, self._smaller, self._id_ends, self._ids = parts
        self._labels, self._root = at, states - 1

    def get(self, word: str) -> bytes | None:
        """The ids of ``word``, or None if the lexicon lacks it."""
        state, number = self._root, 0
        labels, word = self._labels, word.encode()
        for at in range(len(word)):
            edge = self._map.find(word[at:at + 1], labels + self._first[state], labels + self._first[state + 1]) - labels
            if edge < 0:
                return None
            number += self._smaller[edge]
            state = self._target[edge]
        if not self._final[state]:
            return None
        return self._ids[self._id_ends[number]:self._id_ends[number + 1]].tobytes()


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent runs of letters in all texts, lower-cased, at most ``limit``.

    Words of equal frequency are taken all or not at all.
    """
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = kept(docs.select(word).where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).where("n > 1"))
    return [row["word"] for row in most_frequent(counts, "n", limit).collect()]


def ship_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile ``words``, store the automaton on shared storage and give it to every executor; return its file name."""
    encoder = TextEncoder(tokenizer)
    name = f"lexicon-{uuid.uuid4().hex}"
    store, base = fs.FileSystem.from_uri(new_work_dir(spark, "lexicon"))
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/{name}") as out:
        out.write(compile_lexicon({word: encoder.encode(word) for word in words}))
    spark.sparkContext.addFile(f"{base}/{name}" if store.type_name == "local" else f"{store.type_name}://{base}/{name}")
    return name


@lru_cache(maxsize=1)
def _lexicon_encoder(tokenizer: str, name: str) -> TextEncoder:
    return TextEncoder(tokenizer, Lexicon(SparkFiles.get(name)))


def encode_and_decode(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """Encode every whole text (``doc_id``, ``text``) and decode the ids again.

    ``lexicon`` is a name that ``ship_lexicon`` returned. Returns ``doc_id``, ``ids`` (binary,
    little-endian unsigned 32-bit integers) and ``decoded``. A null text has no ids and decodes
    to an empty string; repeated rows stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _lexicon_encoder(tokenizer, lexicon)
        rows, size = [], 0
        names = ["doc_id", "ids", "decoded"]
        types = [pa.int64(), pa.binary(), pa.string()]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py())
                rows.append((doc_id, ids, encoder.decode(ids)))
                size += 3 * len(ids)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return with_package(docs).select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, decoded string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs, tokenizer = documents(spark, root), tokenizer_path("word_bpe_49k.json")
    lexicon = ship_lexicon(spark, frequent_words(docs), tokenizer)
    return encode_and_decode(docs, tokenizer, lexicon).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
