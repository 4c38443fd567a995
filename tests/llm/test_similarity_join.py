"""The similarity join against brute force over all pairs. All texts are made up for the tests."""

import random

import pytest

from emplens.llm.similarity_join import similar_documents
from tests.llm.test_near_copies import brute_force, made_up_texts


def family(chance, members, words, changes):
    """Copies of one text, each with some words of its own."""
    original = [f"o{chance.random()}" for _ in range(words)]
    copies = []
    for _ in range(members):
        copy = list(original)
        for _ in range(chance.randint(0, changes)):
            copy[chance.randrange(words)] = f"n{chance.random()}"
        copies.append(" ".join(copy))
    return copies


def texts_of(case):
    chance = random.Random(case)
    if case == "mixed":
        return made_up_texts()
    copies = family(chance, 60, 90, 4) + family(chance, 30, 200, 9) + family(chance, 20, 12, 1)
    return dict(zip(chance.sample(range(1000), len(copies)), copies))


@pytest.mark.parametrize("case, width, least, blocks", [("mixed", 3, 90, 2000), ("mixed", 5, 80, 3), ("families", 3, 90, 7)])
def test_groups_equal_brute_force(spark, case, width, least, blocks):
    texts = texts_of(case)
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, size int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(df, width, least, blocks).collect()}
    assert got == {i: (n, group) for i, (n, group, _) in brute_force(texts, width, least).items()}


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x y z"), (2, "A b c  d"), (None, "a b c d"), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(df, 3, 90).collect()))
    assert got == [(1, 1, 1), (2, 2, 2), (3, 0, 3)]
    assert similar_documents(df.limit(0)).count() == 0
