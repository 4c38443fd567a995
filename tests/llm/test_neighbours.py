"""Neighbours found along curves against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emplens.llm.neighbours import hilbert_keys, nearest_neighbours


def brute_force(ids, vectors, queries, k):
    for q in queries:
        others = ids != ids[q]
        distance = np.sqrt(np.square(vectors[others] - vectors[q]).sum(axis=1))
        for rank, i in enumerate(np.lexsort((ids[others], distance))[:k], 1):
            yield int(ids[q]), rank, int(ids[others][i]), float(distance[i])


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_in_steps_of_one(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_small_tables_are_searched_exactly(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(300, 5)).astype(np.float32)
    vectors[50:90] = vectors[0]
    ids = np.arange(300) * 5
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    odd = [(2000, None), (2100, []), (2200, [0.0] * 5), (2300, [1.0, None, 1.0, 1.0, 1.0]),
           (2400, [float("nan")] * 5), (2500, [float("inf")] * 5), (2600, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = [tuple(r) for r in nearest_neighbours(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()]
    expected = list(brute_force(ids, vectors.astype(float), np.flatnonzero(ids % 100 == 0), 10))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected], rtol=1e-12)


def test_repeated_rows_count_once(spark):
    chance = np.random.default_rng(4)
    rows = [(i, chance.normal(size=4).astype(np.float32).tolist()) for i in range(31)]
    schema = "vec_id long, embedding array<float>"
    once = nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") % 10 == 0)
    repeated = nearest_neighbours(spark.createDataFrame(rows + rows[:1] + rows[5:6] * 12, schema), F.col("vec_id") % 10 == 0)
    assert once.count() == 40 and sorted(map(tuple, repeated.collect())) == sorted(map(tuple, once.collect()))


def test_few_and_no_candidates(spark):
    schema = "vec_id long, embedding array<float>"
    df = spark.createDataFrame([(0, [1.0, 0.0]), (7, [0.0, 1.0])], schema)
    assert [r["vec_id"] for r in nearest_neighbours(df, F.col("vec_id") == 0).collect()] == [7]
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_recall_on_vectors_without_structure(spark):
    """Random directions in 32 dimensions are the hardest case: 6,000 of them, narrow windows, most neighbours found."""
    vectors = np.random.default_rng(5).normal(size=(6000, 32)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(df, F.col("vec_id") % 100 == 0, window=400).collect()}
    expected = {(q, v) for q, _, v, _ in brute_force(np.arange(6000), vectors.astype(float), range(0, 6000, 100), 10)}
    assert len(found & expected) >= 0.9 * len(expected)


def test_recall_in_a_tight_group_larger_than_the_window(spark):
    """A third of the table lies within a thousandth of the others' spread, in an order unrelated to the ids."""
    chance = np.random.default_rng(6)
    vectors = chance.normal(size=(9000, 16))
    group = np.arange(0, 9000, 3)
    vectors[group] = vectors[0] + 1e-3 * chance.normal(size=(3000, 16))
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(df, F.col("vec_id") % 150 == 0, window=200).collect()}
    expected = {(q, v) for q, _, v, _ in brute_force(np.arange(9000), vectors.astype(float), range(0, 9000, 150), 10)}
    assert len(found & expected) >= 0.9 * len(expected)


def test_the_window_grows_with_the_table(spark):
    """Few curves over a table two hundred times larger than the least window still find most neighbours."""
    vectors = np.random.default_rng(8).normal(size=(400_000, 16)).astype(np.float32)
    table = pa.table({"vec_id": np.arange(400_000), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 16).cast(pa.list_(pa.float32()))})
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % 10_000 == 0, curves=8).collect()}
    expected = {(q, v) for q, _, v, _ in brute_force(np.arange(400_000), vectors.astype(float), range(0, 400_000, 10_000), 10)}
    assert len(found & expected) >= 0.9 * len(expected)
