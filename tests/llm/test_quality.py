"""Quality rules against plain counting, and verdicts on junk. All texts are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from emplens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, repeated, lines = Counter(windows), set(), [line for line in text.split("\n") if WORD.search(line)]
    for i, window in enumerate(windows):
        if count[window] > 1:
            repeated.update(range(i, i + 5))
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            n < 10 or 100 * len(repeated) > 20 * n)


def _check(df):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for r in quality.text_statistics(df).select("text", *columns).collect():
        assert tuple(r)[1:] == plain_statistics(r["text"]), repr(r["text"])[:200]


def test_statistics_equal_plain_counting(spark, odd):
    chance = random.Random(6)
    parts = ["a", "b", "é😀", "\n", " ", "\t", "#", "|", "\x85", "\x0b", "a b c d e f ", "same line\n"]
    texts = ["".join(x + chance.choice(["", " "]) for x in chance.choices(parts, k=chance.randint(0, 60))) for _ in range(1500)]
    _check(spark.createDataFrame([(t, "x") for t in texts + [None, "", "w " * 100_000]], "text string, n_words string"))
    _check(spark.read.parquet(f"{odd}/documents.parquet"))


def test_labelled_junk_goes_and_good_documents_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.judge_documents(docs, quality.trusted_ids(spark, sf001)).join(labels, "doc_id")
    passed = judged.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = dict(tuple(r) for r in passed)
    assert shares[1] == 1.0 and shares[0] < 0.1


def test_kept_rows_keep_their_own_columns(spark):
    chance = random.Random(1)
    good = " ".join(chance.choices([f"w{i}" for i in range(500)], k=200))
    rows = [(1, good, "x"), (2, None, "x"), (3, "too short", "x"), (4, good, "x"), (4, good, "x"), (None, good, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = quality.keep_good_documents(docs, docs.select("doc_id").where("doc_id = 1"))
    assert sorted(tuple(r) for r in kept.collect() if r[0]) == [rows[0], rows[3], rows[4]]
    assert kept.count() == 4 and kept.columns == docs.columns


def test_nothing_trusted_nothing_judged_by_ratio(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * 3) for i in range(20)], "doc_id long, text string")
    none = docs.select("doc_id").limit(0)
    assert set(quality.fit_ratios(docs, none)) == {0.0}
    assert quality.judge_documents(docs.limit(0), none).count() == 0
