"""Quality rules for documents: plain text statistics and a likelihood ratio against trusted text.

Every document's words and word pairs are hashed into buckets. Bucket frequencies among
trusted documents and in the whole corpus give a log-likelihood ratio per bucket; a
document's score is its mean. Text that resembles the trusted documents scores about zero
or more, while junk made of patterns that they lack falls far below. Everything runs as
built-in column expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.tables import documents
from emplens.session import read_table

BUCKETS = 10_000
#: Least mean log-likelihood ratio (in nats per n-gram) of a document that is kept.
LEAST_RATIO = -0.25
#: The trusted multinomial is fitted on at most so many documents, those with the smallest hashes of their ids.
TRUSTED_DOCUMENTS = 20_000

_SPACE = r"[\x20\x09-\x0D]+"
#: Runs of letters and digits, and runs of other characters, each a token of the n-grams.
_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _after(items: Column, skipped: int) -> Column:
    """``items`` without the first ``skipped``, to be zipped with ``items``."""
    return F.slice(items, skipped + 1, F.size(items))


def _repeated_words(sorted_windows: Column) -> Column:
    """How many words lie in a window that occurs twice, from (hash, place) pairs in order."""
    twins = F.zip_with(sorted_windows, F.slice(sorted_windows, 2, F.size(sorted_windows)),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])))
    places = F.array_sort(F.flatten(F.filter(twins, lambda pair: pair.isNotNull())))
    # A window adds the words that the one before it doesn't cover.
    return F.aggregate(places, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("words")),
                       lambda done, place: F.struct(place.alias("last"),
                                                    (done["words"] + F.least(F.lit(5), place - done["last"])).alias("words")),
                       lambda done: done["words"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of ``text`` and ``base_failed`` to ``docs``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in five-word windows found
    twice or more). A null text counts as empty and fails. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("_words")
    # Windows are hashed by zipping, not by index: were Spark to merge these steps, looking a
    # word up by its place would split the text anew for each window.
    pairs = F.zip_with(words, _after(words, 1), lambda a, b: F.xxhash64(a, b))
    fours = F.zip_with("_pairs", _after(F.col("_pairs"), 2), lambda a, b: F.xxhash64(a, b))
    fives = F.slice(F.zip_with(fours, _after(words, 4), lambda a, b: F.xxhash64(a, b)), 1, F.size(words) - 4)
    counted = (docs.withColumn("_words", _words(text)).withColumn("_lines", lines)
               .withColumn("_pairs", pairs).withColumn("_windows", F.when(F.size("_words") > 5, fives)))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    places = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    n_words, n_repeats = F.size("_words").cast("long"), F.coalesce(_repeated_words(F.col("_places")), F.lit(0)).cast("long")
    return (counted.withColumn("_places", F.when(repeats, F.array_sort(places)))
            .withColumns({
                "n_words": n_words,
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": n_repeats})
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .drop("_words", "_lines", "_pairs", "_windows", "_places"))


def _with_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Add ``_ngrams``, the buckets of every token of ``text`` and of every token with its successor."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_TOKEN), F.lit(0))
    bucket = lambda *words: F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")
    return (docs.withColumn("_tokens", tokens)
            .withColumn("_ngrams", F.concat(F.transform("_tokens", lambda token: bucket(token)),
                                            F.zip_with("_tokens", _after(F.col("_tokens"), 1), lambda a, b: bucket(a, b))))
            .drop("_tokens"))


def fit_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log-likelihood ratio per bucket between ``trusted`` (column ``doc_id``) and all ``docs``.

    The corpus frequencies count every document. Trusted frequencies are smoothed towards the
    corpus, so without trusted documents every ratio is zero.
    """
    sample = (trusted.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("_trusted", F.lit(1)))
    # At most TRUSTED_DOCUMENTS ids, so every executor can hold them.
    counts = (_with_ngrams(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left"), buckets)
              .select("_trusted", F.explode_outer("_ngrams").alias("bucket")).where("bucket is not null")
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("_trusted").alias("trusted")).collect())
    corpus, target = sum(row["corpus"] for row in counts), sum(row["trusted"] for row in counts)
    ratios = [0.0] * buckets
    for row in counts:
        share = row["corpus"] / corpus
        ratios[row["bucket"]] = math.log((row["trusted"] + buckets * share) / (target + buckets) / share)
    return ratios


def score_documents(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``ratio``, the mean log-likelihood ratio of a text's n-grams (0 for a text without any)."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate("_ngrams", F.lit(0.0), lambda done, bucket: done + F.get(table, bucket))
    return (_with_ngrams(docs, len(ratios))
            .withColumn("ratio", F.when(F.size("_ngrams") > 0, total / F.size("_ngrams")).otherwise(0.0)).drop("_ngrams"))


def judge_documents(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add the text statistics, ``ratio`` and ``kept`` to ``docs``.

    A document is kept if it passes the base rules and its ratio is at least ``least_ratio``.
    Null and empty texts are not kept; repeated rows get equal verdicts.
    """
    judged = score_documents(text_statistics(docs), fit_ratios(docs, trusted))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))


def keep_good_documents(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their own columns."""
    # Whole rows travel as one struct, so that no column of theirs can clash with the verdict's.
    # The row number keeps Spark from moving the filter below the verdict and computing it twice.
    judged = judge_documents(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), trusted, least_ratio)
    return judged.select("row", "kept", F.monotonically_increasing_id().alias("n")).where("kept and n >= 0").select("row.*")


def trusted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read_table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    judged = judge_documents(documents(spark, root).select("doc_id", "text"), trusted_ids(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")
