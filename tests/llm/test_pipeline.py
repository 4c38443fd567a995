"""The pipeline's stages on odd rows. All texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, kept string, row int, spans string"


def rows_and_copies():
    chance = random.Random(2)
    text = lambda: " ".join(f"{chance.choice(['the', 'of', 'and'])} w{chance.randrange(500)}" for _ in range(60))
    rows = [(i, text()) for i in range(12)]
    rows += [(20, rows[0][1]), (None, text()), (None, text()), (5, rows[5][1]), (13, None), (14, "")]
    return [(i, t, "en", "x", 1, "y") for i, t in rows]


@pytest.fixture
def folder(spark, tmp_path):
    docs = spark.createDataFrame(rows_and_copies(), COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id < 12").distinct().select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = Counter(map(tuple, docs.collect()))
    good, unique, masked, packed = (stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES)
    assert good.columns == unique.columns == masked.columns == docs.columns
    assert Counter(map(tuple, good.collect())) <= before
    # Only the copy goes; rows without an id or words stay, as do both deliveries of one row.
    assert Counter(map(tuple, unique.collect())) == before - Counter(row for row in before if row[0] == 20)
    assert Counter(map(tuple, masked.collect())) == before
    assert Counter(r["doc_id"] for r in packed.collect()) == Counter(row[0] for row in before.elements())


def test_the_whole_pipeline_runs_on_odd_rows_and_on_none(spark, folder, tmp_path):
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()]
    assert 20 not in ids and ids.count(None) <= 2
    empty = f"{tmp_path}/none"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
