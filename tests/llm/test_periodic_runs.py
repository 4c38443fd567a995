"""Runs against a plain search over all periods. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from emplens.llm.periodic_runs import find_runs, periodic_runs, recurrences, run_digests


def plain_runs(words):
    """Every maximal stretch of every period, each kept under its smallest one."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def looping_words(chance):
    words = []
    for _ in range(chance.randint(1, 5)):
        words += chance.choices(range(chance.choice([1, 2, 3, 50])), k=chance.randint(0, 60))
        loop = chance.choices(range(chance.choice([2, 3, 80])), k=chance.randint(1, 70))
        words += (loop * 9)[:chance.randint(1, 9 * len(loop))]
    return words


@pytest.mark.parametrize("seed", range(150))
def test_runs_equal_a_plain_search(seed):
    words = looping_words(random.Random(seed))
    assert find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_nested_runs_are_all_found():
    inner = [1, 2] * 15 + [3]
    words = [7, 8] + inner * 5 + [9]
    assert find_runs(np.array(words)) == plain_runs(words)
    assert (2, 155, 31) in plain_runs(words) and (2, 30, 2) in plain_runs(words)


def test_recurrences_are_the_places_of_equal_blocks():
    codes = np.random.default_rng(3).integers(0, 2, 200)
    starts, distances = recurrences(codes, np.arange(0, 184, 16), 16, 1)
    plain = [(s, d) for s in range(0, 184, 16) for d in range(1, 32)
             if s + d + 16 <= 200 and (codes[s:s + 16] == codes[s + d:s + d + 16]).all()]
    assert list(zip(starts, distances)) == plain


def test_long_loops_take_little_longer_than_their_length():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_documents_lose_their_repeats(spark):
    texts = [(1, "a b\tc " + "x y\n" * 20 + "end"), (2, None), (3, ""), (4, "no loop here"), (None, "go " * 30), (1, "go " * 30)]
    df = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, runs string")
    got = {(r["doc_id"], r["collapsed"], tuple(map(tuple, r["runs"]))) for r in periodic_runs(df).collect()}
    assert got == {(1, "a b c x y end", ((3, 40, 2),)), (2, "", ()), (3, "", ()), (4, "no loop here", ()),
                   (None, "go", ((0, 30, 1),)), (1, "go", ((0, 30, 1),))}
    assert periodic_runs(df.limit(0)).count() == 0


def test_digests_name_the_most_repetitive_run(spark):
    text = "a b c " * 10 + "- " + "d e " * 15 + "+ " + "f g " * 15
    row, empty = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 31, 30, 2, 15000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,30,3\n31,30,2\n62,30,2\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b c - d e + f g").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (2, 0, None, None, None, None, nothing, nothing)
