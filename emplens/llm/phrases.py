"""Mining fixed phrases: words that stand together more often than their parts would suggest.

Every word starts a suffix of its piece of text. Suffixes, cut at the greatest phrase length, are
routed by their leading words, so that all that begin alike meet in one task. There a multikey
three-way quicksort orders them: a word in the middle divides them into smaller, equal and larger
ones, and the equal ones go on with their next word. The size of an equal part is the count of
the phrase that its suffixes begin with, and any part too small to hold a frequent phrase is
abandoned unsorted.

This happens twice. Suffixes of one and two words come first. A phrase is no more frequent than the
pairs of words in it, so only suffixes made of frequent pairs go on to the second pass, which
routes them by three words. Equal suffixes of one task are sent once, with their number, so a very
common word or phrase brings a task no more than a few rows from each of the others.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emplens.llm.tables import documents, kept, with_package

MOST_WORDS = 4
LEAST_COUNT = 30
#: Phrases found within a longer one so many times in a hundred are left to it.
CONTAINED = 80
#: Bits that say which pairs of words are frequent. Where they are too few to tell, more suffixes are sent than needed.
PAIR_BITS = 1 << 25
#: Different suffixes that a task gathers before it sends them.
GATHERED = 400_000
#: Characters of text whose suffixes one task sorts, about.
TASK_CHARS = 12_000_000

_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n\n\n\n\n\n\n\n\n abcdefghijklmnopqrstuvwxyz")
_SUFFIXES = pa.schema([("lang", pa.string()), ("leading", pa.int32()), ("words", pa.string()), ("times", pa.int64())])


def _short(words: list[bytes], single: Counter, pairs: Counter) -> None:
    single.update(words)
    # All words together count as one that is empty.
    single[b""] += len(words)
    pairs.update(map(b" ".join, zip(words, words[1:])))


def _long(words: list[bytes], longer: Counter, frequent: bytes) -> None:
    joined = [frequent[zlib.crc32(b" ".join(pair)) % len(frequent)] for pair in zip(words, words[1:])]
    joined.append(0)
    for i in range(len(words) - 2):
        if joined[i] and joined[i + 1]:
            longer[b" ".join(words[i:i + 3 + joined[i + 2]])] += 1


def suffix_rows(docs: DataFrame, pairs: bytes | None = None) -> DataFrame:
    """Suffixes of all pieces of text: ``lang``, ``leading`` (words to route by), ``words`` and their ``times`` in a task.

    Those of one and two words or, given the bits of frequent ``pairs``, those of three and four.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, dict[int, Counter]] = {}
        frequent = pairs and np.unpackbits(np.frombuffer(pairs, np.uint8), bitorder="little").tobytes()

        def send() -> Iterator[pa.RecordBatch]:
            for lang, counters in gathered.items():
                for leading, counter in counters.items():
                    words, times = list(counter), np.fromiter(counter.values(), np.int64, len(counter))
                    for at in range(0, len(words), 50_000):
                        part = pa.array(words[at:at + 50_000], pa.binary()).cast(pa.string())
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), pa.array([leading] * len(part), pa.int32()), part,
                                                          pa.array(times[at:at + 50_000])], schema=_SUFFIXES)
            gathered.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counters = gathered.setdefault(lang, {3: Counter()} if pairs else {1: Counter(), 2: Counter()})
                for piece in (text.as_py() or "").encode().translate(_PLAIN).split(b"\n"):
                    words = [word for word in piece.split(b" ") if word]
                    if pairs:
                        _long(words, counters[3], frequent)
                    elif words:
                        _short(words, counters[1], counters[2])
                if sum(map(len, counters.values())) > GATHERED:
                    yield from send()
        yield from send()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "lang string, leading int, words string, times bigint")


def frequent_prefixes(words: np.ndarray, times: np.ndarray, shortest: int, least: int) -> list[tuple[int, int, int]]:
    """Prefixes of ``shortest`` or more words that ``least`` or more suffixes begin with: a row that has it, its length and count.

    ``words`` has a row of word numbers for each suffix, filled up with -1; each stands for ``times`` suffixes.
    """
    found, parts = [], [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        if times[rows].sum() < least:
            continue
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        smaller, larger, equal = rows[column < pivot], rows[column > pivot], rows[column == pivot]
        parts += [(part, depth) for part in (smaller, larger) if len(part)]
        if pivot >= 0:
            count = int(times[equal].sum())
            if depth + 1 >= shortest and count >= least:
                found.append((int(equal[0]), depth + 1, count))
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))
    return found


def _sorted_counts(suffixes: DataFrame, tasks: int, least: int) -> DataFrame:
    """Sort suffixes in ``tasks`` tasks and count the phrases they begin with."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _SUFFIXES)
        for lang in table["lang"].unique().to_pylist():
            for leading in table["leading"].unique().to_pylist():
                part = table.filter((pc.field("lang") == lang) & (pc.field("leading") == leading)).combine_chunks()
                if not len(part):
                    continue
                split = pc.split_pattern(part["words"].combine_chunks(), " ")
                lengths, names = pc.list_value_length(split).to_numpy(), split.flatten().dictionary_encode()
                words = np.full((len(part), MOST_WORDS if leading > 2 else leading), -1, np.int32)
                words[np.arange(words.shape[1]) < lengths[:, None]] = names.indices.to_numpy()
                found = frequent_prefixes(words, part["times"].to_numpy(), leading, least)
                phrases = [" ".join(names.dictionary.take(pa.array(words[row, :length])).to_pylist()) for row, length, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(phrases, pa.string()), pa.array([f[1] for f in found], pa.int32()),
                     pa.array([f[2] for f in found], pa.int64())], names=["lang", "phrase", "length", "count"])

    return suffixes.repartition(tasks, "lang", F.substring_index("words", " ", 3)).mapInArrow(
        sort, "lang string, phrase string, length int, count bigint")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase`` (joined by spaces), ``length`` in words and ``count`` of all phrases found ``least`` times or more.

    The empty phrase counts all words of a language.
    """
    tasks = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // TASK_CHARS + 1
    short = kept(_sorted_counts(suffix_rows(docs), tasks, least))
    bit = F.crc32(F.col("phrase").cast("binary")) % PAIR_BITS
    bits = (short.where("length = 2").select((bit / 64).cast("int").alias("place"), (bit % 64).cast("int").alias("bit"))
            .groupBy("place").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    pairs = np.zeros(PAIR_BITS // 64, np.int64)
    pairs[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return short.unionByName(_sorted_counts(suffix_rows(docs, pairs.tobytes()), tasks, least))


def _parts(phrase: str, first: str, length: str) -> str:
    """SQL for ``length`` words of ``phrase`` from word ``first`` on."""
    return f"array_join(slice(split({phrase}, ' '), {first}, {length}), ' ')"


def collocations(docs: DataFrame, least: int = LEAST_COUNT, contained: int = CONTAINED, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language in ``docs`` (``lang``, ``text``).

    Text is lower-cased (A to Z) and cut at punctuation marks and line ends; phrases don't reach across. A phrase found
    ``a`` times, whose first words are found ``l`` and the rest ``r`` times, scores 2,000,000 * a / (l + r), rounded down,
    where it is cut so that this is least. Phrases that mostly occur within one longer phrase are left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Rows without a language
    are one language, ``und``; null texts are empty; repeated rows count each time, and other columns are ignored.
    """
    docs = with_package(docs)
    counts = kept(phrase_counts(docs, least))
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"))
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"part_{name}"), F.col("count").alias(name))

    within = phrases.selectExpr("lang", "a longer", "phrase whole", "length", "explode(sequence(2, length - 1)) size").where("size < length").selectExpr(
        "lang", "longer", "whole", "size", "explode(sequence(1, length - size + 1)) first").selectExpr("lang", "longer", f"{_parts('whole', 'first', 'size')} phrase")
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = phrases.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * contained))

    cuts = alone.selectExpr("lang", "phrase", "length", "a", "explode(sequence(1, length - 1)) k").selectExpr(
        "lang", "phrase", "a", "k", f"{_parts('phrase', '1', 'k')} part_l", f"{_parts('phrase', 'k + 1', 'length - k')} part_r")
    scored = cuts.join(part("l"), ["lang", "part_l"]).join(part("r"), ["lang", "part_r"]).withColumn(
        "score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")))


def mined_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most fixed phrases of each language of the documents."""
    return collocations(documents(spark, root))
