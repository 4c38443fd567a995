"""Near copies against brute force over all pairs. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from emplens.llm import near_copies as module
from emplens.llm.near_copies import near_copies
from tests.test_components import plain_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(texts, width, least):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    links = [(i, i) for i in sets]
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= least * len(a | b):
                links.append((i, j))
    groups = plain_components(links)
    return {i: (len(sets[i]), groups[i], groups[i] == i) for i in sets}


def made_up_texts():
    chance = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "É", "x\x85y", "Ab"]
    passage = chance.choices(vocabulary, k=40)
    texts = []
    for group in range(12):
        words = chance.choices(vocabulary, k=chance.randint(3, 120)) + passage * (group % 3 == 0)
        for _ in range(chance.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(chance.randint(0, 5)):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts.append(chance.choice([" ", "\n", " \t "]).join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "Two words", texts[0].upper(), texts[0], texts[0]]
    ids = chance.sample(range(1000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize("width, least, nodes, blocks", [(3, 85, 2000, 3000), (5, 80, 2, 4)])
def test_groups_equal_brute_force(spark, width, least, nodes, blocks):
    """The second case makes nodes and blocks so small that every way for large groups is taken."""
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, cluster string")
    got = near_copies(df, width, least, nodes, blocks).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == brute_force(texts, width, least)


def test_an_empty_table_has_no_groups(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("own_words", [15, 8])
def test_pages_of_one_template_meet_in_bounded_blocks(spark, monkeypatch, own_words):
    """Pages too different to be linked, but similar enough for candidates; with fewer own words some are near the threshold."""
    chance, sizes, confirmed = random.Random(5), [], module.confirmed_links

    def measured(docs, placed, *rest):
        blocks = placed.select("cluster", F.explode("blocks").alias("block")).groupBy("cluster", "block").count()
        sizes.append(blocks.agg(F.max("count")).first()[0] or 0)
        return confirmed(docs, placed, *rest)

    monkeypatch.setattr(module, "confirmed_links", measured)
    template = [f"t{i}" for i in range(100)]
    texts = {i: " ".join(template + [f"u{chance.random()}" for _ in range(own_words + i % 3)]) for i in range(300)}
    texts |= {300 + i: texts[i] + " end" for i in range(0, 40, 4)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_copies(df, 5, 80, block_documents=50).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == brute_force(texts, 5, 80)
    assert len(sizes) == 2 and max(sizes) <= 100
