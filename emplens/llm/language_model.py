"""Scoring documents with a language model learned from the corpus.

Every word is predicted from the words before it by hashed-context bit predictors, whose mix adapts
while a document is read (see ``word_mixing``). Words outside the frequent ones share one prediction and are told
apart by their exact frequency or, when new, by a byte model of the same kind that spells them (see
``bit_mixing``). Words that a document has used before become likelier in it. The vocabulary is a table as
large as the corpus needs: only the most frequent words are sent to every task, and documents meet the others
in a join.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.bit_mixing import CONTEXTS, SLOT_BITS, Mixer, count_slots
from emplens.llm.tables import documents, most_frequent, with_package
from emplens.llm.word_mixing import CONTEXTS as WORD_CONTEXTS, WordMixer, WordTree
from emplens.session import staged

#: Words whose probabilities every task holds.
FREQUENT_WORDS = 150_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
#: Distinct words per task of the byte model, and per step of its arrays.
TASK_WORDS, STEP_WORDS = 400_000, 10_000
#: Bytes of text that a task splits into words at once, unless one document has more.
PIECE_BYTES = 4_000_000
#: Words that a task learns from or scores at once, unless one document has more.
READ_WORDS = 200_000
#: Numbers in a part of the word contexts' counts, the unit in which Spark adds them up.
PART = 1 << 15
#: Share of a word's probability that comes from its frequency in the document so far.
RECENT = 0.1
#: Ends every document. Words hold no white space, so none equals it.
END = b"\n"


def _packed(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


class Shared:
    """A ``value`` to broadcast. Every executor stores it on disk, and tables of counts are mostly zeros, so it travels compressed."""

    def __init__(self, value):
        self.value = value

    def __getstate__(self) -> bytes:
        return _packed(pickle.dumps(self.value, pickle.HIGHEST_PROTOCOL))

    def __setstate__(self, state: bytes) -> None:
        self.value = pickle.loads(_unpacked(state))


def _piece(batch: pa.RecordBatch, start: int) -> pa.RecordBatch:
    """Rows of ``batch`` (with ``text``) from ``start`` on that hold about ``PIECE_BYTES``, at least one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text").slice(start)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    return batch.slice(start, max(int(np.searchsorted(ends, PIECE_BYTES, "right")), 1))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all ``texts`` in a row, A to Z lower-cased, and how many each text has. Only ASCII white space parts them."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    # White space at the edges of a text leaves empty words.
    filled = pc.not_equal(words, "")
    return words.filter(filled).cast(pa.binary()), np.bincount(text.filter(filled).to_numpy(), minlength=len(texts))


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word of ``docs`` (``text``, ``held_out``) and how often it occurs outside held-out documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                piece, parts = _piece(batch, start), [counts]
                start += piece.num_rows
                for held_out in (False, True):
                    texts = piece.column("text").filter(pc.equal(piece.column("held_out"), held_out))
                    found = pc.value_counts(_words(texts)[0])
                    n = pa.array(np.zeros(len(found), np.int64)) if held_out else found.field("counts")
                    ends = pa.table({"word": pa.array([END], pa.binary()), "n": pa.array([0 if held_out else len(texts)], pa.int64())})
                    parts += [pa.table({"word": found.field("values"), "n": n}), ends.slice(0, min(len(texts), 1))]
                counts = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
                if len(counts) > COUNTED_WORDS:
                    yield from counts.to_batches()
                    counts = counts.slice(0, 0)
        yield from counts.to_batches()

    return docs.select("text", "held_out").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_WORDS):
            part = batch.slice(at, STEP_WORDS)
            yield part.column(0).to_pylist(), part.column(1).to_numpy()


def train_byte_model(words: DataFrame) -> Mixer:
    """Fit the byte model on distinct ``words`` (each counts once, as it is to spell words not seen before).

    Slot counts have a fixed size and are summed by Spark; each task then learns mixing weights
    over its own words, and the weights are averaged.
    """
    spark = words.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((CONTEXTS, 2 << SLOT_BITS))
        for step, n in _steps(batches):
            count_slots(step, np.ones(len(n)), seen)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(seen.ravel()[slots].astype(np.int64))],
                                         names=["slot", "seen"])

    slots = words.mapInArrow(count, "slot int, seen bigint").groupBy("slot").agg(F.sum("seen").cast("float").alias("seen")).toArrow()
    seen = np.zeros(CONTEXTS * (2 << SLOT_BITS), np.float32)
    seen[slots["slot"].to_numpy()] = slots["seen"].to_numpy()
    shared = spark.sparkContext.broadcast(Shared(seen))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, learned = Mixer(shared.value.value), 0
        for step, n in _steps(batches):
            mixer.learn(step, np.ones(len(n)))
            learned += len(step)
        yield pa.RecordBatch.from_pydict({"learned": [learned], "weights": [mixer.weights.ravel().tolist()],
                                          "corrections": [mixer.corrections.ravel().tolist()]})

    parts = words.mapInArrow(learn, "learned bigint, weights array<double>, corrections array<double>").where("learned > 0").collect()
    if not parts:
        return Mixer(seen)
    weights = np.average([p["weights"] for p in parts], axis=0, weights=[p["learned"] for p in parts])
    corrections = np.sum([p["corrections"] for p in parts], axis=0)
    return Mixer(seen, weights.reshape(-1, CONTEXTS), corrections.reshape(2, -1))


def score_vocabulary(words: DataFrame, mixer: Mixer, tokens: int, types: int) -> DataFrame:
    """Add ``chance``, the probability of each word among these ``words``: its frequency, backed by the byte model for what is new.

    They occur ``tokens`` times; ``types`` is the weight of what is new.
    """
    shared = words.sparkSession.sparkContext.broadcast(Shared(mixer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, n in _steps(batches):
            spelled = 10.0 ** np.maximum(shared.value.value.log10_probability(step), -290)
            # With nothing learned, every word is new.
            chance = (n + types * spelled) / (tokens + types) if types else spelled
            yield pa.RecordBatch.from_arrays([pa.array(step, pa.binary()), pa.array(n), pa.array(chance)],
                                             names=["word", "n", "chance"])

    return words.mapInArrow(run, "word binary, n bigint, chance double")


def _numbered(batches: Iterator[pa.RecordBatch], leaves: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with their words: the words of all texts in a row, and for these and the ends after each text the leaf, the place and the document."""
    end_leaf = leaves.index(END).as_py()
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            piece = _piece(batch, start)
            found, sizes = _words(piece.column("text"))
            leaf = pc.fill_null(pc.index_in(found, value_set=leaves), len(leaves)).to_numpy().astype(np.int64)
            # Every text has an end behind its words.
            leaf = np.insert(leaf, np.cumsum(sizes), end_leaf if end_leaf >= 0 else len(leaves))
            ends, row, last = np.append(0, np.cumsum(sizes + 1)), 0, start + piece.num_rows == batch.num_rows
            while row < piece.num_rows:
                stop = int(np.searchsorted(ends, ends[row] + READ_WORDS))
                if stop > piece.num_rows and row and not last:
                    # Too few words are left; they are read with the rows that follow.
                    break
                stop = min(stop, piece.num_rows)
                lengths = np.diff(ends[row:stop + 1])
                yield (piece.slice(row, stop - row), found.slice(ends[row] - row, ends[stop] - ends[row] - (stop - row)), leaf[ends[row]:ends[stop]],
                       np.arange(ends[stop] - ends[row]) - np.repeat(ends[row:stop] - ends[row], lengths), np.repeat(np.arange(stop - row), lengths))
                row = stop
            start += row


def train_word_mixer(docs: DataFrame, tree: WordTree, leaves: pa.Array) -> WordMixer:
    """Learn from ``docs`` (``text``) how the words before a word predict it.

    Each task counts its own documents. Counts have a fixed size; Spark adds them up in parts, and weights are averaged.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(Shared((tree, leaves)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, leaves = shared.value.value
        mixer = WordMixer(tree)
        for _, _, words, place, _ in _numbered(batches, leaves):
            mixer.learn(words, place)
        if mixer.steps:
            for part, seen in enumerate(mixer.seen.reshape(-1, PART)):
                yield pa.RecordBatch.from_pydict({"part": [part], "seen": [_packed(seen.astype(np.uint32).tobytes())]})
            yield pa.RecordBatch.from_pydict({"part": [-1], "seen": [_packed(np.append(mixer.steps, mixer.steps * mixer.weights).astype(np.float32).tobytes())]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, seen in zip(*(column.to_pylist() for column in batch.columns)):
                sums[part] = sums.get(part, 0.0) + np.frombuffer(_unpacked(seen), np.float32 if part < 0 else np.uint32).astype(np.float64)
        for part, total in sums.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "seen": [total.astype(np.float32).tobytes()]})

    columns = "part bigint, seen binary"
    # Every task hands on counts of full size, however few documents it has read.
    texts = docs.select("text").coalesce(2 * context.defaultParallelism)
    sums = texts.mapInArrow(count, columns).repartition(16, "part").mapInArrow(add, columns).toArrow()
    parts = {part: np.frombuffer(seen, np.float32) for part, seen in zip(sums["part"].to_pylist(), sums["seen"].to_pylist())}
    if not parts:
        return WordMixer(tree)
    steps, *weights = parts.pop(-1)
    return WordMixer(tree, np.concatenate([parts[part] for part in sorted(parts)]),
                     np.array(weights, np.float32).reshape(WORD_CONTEXTS + 1, -1) / steps)


def _earlier(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """How often each word has occurred before in its document."""
    key = document * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    times = np.empty(len(words), np.int64)
    times[order] = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return times


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document (``doc_id``, ``text``; null: empty) with a model of those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies), ``score`` (the model's log10 probability of the text)
    and ``bits_per_byte``. Repeated rows are scored each; an empty table gives an empty result.
    """
    marked = with_package(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = staged(count_words(marked), "words")
    size = words.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
                     F.count_if(F.col("n") > 0).alias("types")).first()
    tokens, types = size["tokens"], size["types"]
    frequent = most_frequent(words.where("n > 0"), "n", FREQUENT_WORDS).orderBy(F.desc("n"), "word").toArrow()
    counts = frequent["n"].to_pylist()
    leaves = frequent["word"].combine_chunks().cast(pa.binary())
    spread = staged(words.repartition(-(-max(size["words"], 1) // TASK_WORDS)), "spread-words")
    speller = train_byte_model(spread.where("n > 0"))
    others = spread.where(F.col("n") < counts[-1]) if counts else spread
    # What the frequent words leave, and one more for each known word, is shared by the others.
    left = tokens - sum(counts)
    vocabulary = staged(score_vocabulary(others, speller, left, types), "vocabulary")
    mixer = train_word_mixer(marked.where("not held_out"), WordTree(counts, left + types), leaves)
    bases = np.array([math.log10((n + 1) / (tokens + types + 1)) for n in counts] + [0.0])
    shared = docs.sparkSession.sparkContext.broadcast(Shared((mixer, leaves, bases)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums per document, and a row per infrequent word with what its earlier use in the text adds to it."""
        mixer, leaves, bases = shared.value.value
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                            ("bytes", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
                            ("word", pa.binary()), ("recent", pa.list_(pa.float32()))])
        for rows, found, words, place, document in _numbered(batches, leaves):
            size = rows.num_rows
            chance = (1 - RECENT) * 10 ** np.maximum(mixer.log10_probability(words, place, document), -290)
            known = words < len(leaves)
            again = np.where(known, RECENT * _earlier(words, document) / np.maximum(place, 1), 0)
            sums = [np.bincount(document, values, size) for values in (known, bases[words], np.log10(chance + again))]
            lengths = np.bincount(document, minlength=size)
            letters = np.bincount(np.delete(document, np.cumsum(lengths) - 1), pc.binary_length(found).to_numpy(), size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                rows.column("row"), rows.column("doc_id").cast(pa.int64()), rows.column("held_out"), pa.array(lengths),
                pa.array(letters + lengths), pa.array(sums[0].astype(np.int64)),
                pa.array(sums[1]), pa.array(sums[2]), pa.nulls(size, pa.binary()), pa.nulls(size, schema.field("recent").type)],
                schema=schema)
            at = np.flatnonzero(~known)
            if not len(at):
                continue
            # Ends are not among the words found; they come last here.
            is_end = np.append(document[1:] != document[:-1], True)[at]
            new = pa.concat_arrays([found, pa.array([END], pa.binary())]).take(pa.array(np.where(is_end, len(found), at - document[at]))).dictionary_encode()
            number = new.indices.to_numpy().astype(np.int64)
            key = document[at] * len(new.dictionary) + number
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            uses = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
            recent = uses * (RECENT / np.maximum(place[at], 1) / chance[at])[order]
            zeros = pa.array(np.zeros(len(first), np.int64))
            yield pa.RecordBatch.from_arrays([
                rows.column("row").take(pa.array(document[at][order[first]])), pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.bool_()),
                zeros, zeros, zeros, zeros.cast(pa.float64()), zeros.cast(pa.float64()), new.dictionary.take(pa.array(number[order[first]])),
                pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)), pa.array(recent.astype(np.float32))).cast(
                    schema.field("recent").type)], schema=schema)

    columns = ("row bigint, doc_id bigint, held_out boolean, n_tokens bigint, bytes bigint, n_known bigint, "
               "base_score double, score double, word binary, recent array<float>")
    read_rows = marked.select("row", "doc_id", "text", "held_out").mapInArrow(read, columns)
    times = F.coalesce(F.size("recent"), F.lit(0))
    joined = read_rows.join(vocabulary.hint("merge"), "word", "left").select(
        "row", "doc_id", "held_out", "n_tokens", "bytes",
        (F.col("n_known") + F.when(F.col("n") > 0, times).otherwise(0)).alias("n_known"),
        (F.col("base_score") + F.when(F.col("word").isNotNull(), times * F.log10(
            (F.col("n") + 1) / F.lit(float(tokens + types + 1)))).otherwise(0.0)).alias("base_score"),
        (F.col("score") + F.when(F.col("word").isNotNull(), F.aggregate(
            "recent", F.lit(0.0), lambda total, share: total + F.log10(F.col("chance") + share))).otherwise(0.0)).alias("score"))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        *(F.sum(name).alias(name) for name in ("n_tokens", "bytes", "n_known", "base_score", "score")))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
                       "score", (-F.col("score") / math.log10(2) / F.col("bytes")).alias("bits_per_byte"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them, chosen by checksum, is held out."""
    return score_documents(documents(spark, root), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
