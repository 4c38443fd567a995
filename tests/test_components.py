"""Connected components against a plain search."""

import random

from emplens.operators.components import connected_components


def plain_components(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in parent}


def test_components_match_a_plain_search(spark):
    chance = random.Random(4)
    order = chance.sample(range(1000, 1300), 300)
    links = list(zip(order, order[1:]))  # one chain of 300 nodes in random order
    links += [(chance.randrange(200), chance.randrange(200)) for _ in range(120)] + [(900, 900), (5, 5)]
    got = connected_components(spark.createDataFrame(links + [(None, 3), (7, None)], "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == plain_components(links)
    assert got.count() == len(plain_components(links))


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
