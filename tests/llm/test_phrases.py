"""Phrase mining against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from emplens.llm import phrases as module
from emplens.llm.phrases import collocations, frequent_prefixes


def plain_collocations(rows, least, contained=80, best=2000):
    result = []
    for lang in sorted({lang or "und" for lang, _ in rows}):
        count, n = Counter(), 0
        for _, text in (row for row in rows if (row[0] or "und") == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                count.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        found = [p for p, a in count.items() if len(p) > 1 and a >= least]
        hidden = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * count[p] >= contained * count[p[i:j]]}
        scored = []
        for p in set(found) - hidden:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, n, -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return result


def made_up_rows(seed):
    chance = random.Random(seed)
    vocabulary = ["the", "The", "of", "New", "york", "été", "x\x85y", "a b", "日本", "-", "ok"]
    rows = []
    for _ in range(150):
        words = []
        for _ in range(chance.randint(0, 40)):
            words += chance.choice([["new", "York", "city"], ["once", "upon", "a", "time", "there"], [chance.choice(vocabulary)]])
        separators = chance.choices([" ", "  ", "\t", ", ", ".", "\n", " ;", "\x0b"], [20, 1, 1, 1, 1, 1, 1, 1], k=len(words))
        rows.append((chance.choice(["en", "en", "de", None]), "".join(map("".join, zip(words, separators)))))
    return rows + [("en", None), ("fr", ""), ("fr", "rare words"), (None, " . ")]


@pytest.mark.parametrize("seed, least, best, gathered", [(1, 5, 2000, 400_000), (2, 12, 7, 20)])
def test_phrases_equal_plain_counting(spark, monkeypatch, seed, least, best, gathered):
    monkeypatch.setattr(module, "GATHERED", gathered)
    monkeypatch.setattr(module, "TASK_CHARS", 3000)
    rows = made_up_rows(seed)
    df = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    got = sorted(map(tuple, collocations(df, least, best=best).collect()))
    expected = plain_collocations(rows, least, best=best)
    assert got == sorted(expected) and expected


def test_too_few_bits_for_pairs_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "PAIR_BITS", 64)
    rows = made_up_rows(3)
    got = sorted(map(tuple, collocations(spark.createDataFrame(rows, "lang string, text string"), 5).collect()))
    assert got == sorted(plain_collocations(rows, 5))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_prefixes_are_counted_with_their_times():
    words = np.array([[1, 2, -1], [1, 2, 3], [1, 4, -1], [5, -1, -1]])
    found = frequent_prefixes(words, np.array([2, 1, 4, 9]), 1, 3)
    assert sorted((tuple(words[row, :length].tolist()), count) for row, length, count in found) == [
        ((1,), 7), ((1, 2), 3), ((1, 4), 4), ((5,), 9)]
