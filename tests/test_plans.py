"""Physical plans: page bodies reach Python once and never cross a shuffle on large inputs."""

from __future__ import annotations

from emplens.operators import extract as X
from emplens.operators import history as H
from emplens.operators.routing import route_pages
from emplens.sources.snapshots import load_page_snapshots, read_snapshots

from . import pages as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _below(plan: str, marker: str) -> str:
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if marker in line)
    depth = len(lines[start]) - len(lines[start].lstrip(" :+-"))
    below = []
    for line in lines[start + 1:]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        below.append(line)
    return "\n".join(below)


def _many_splits(spark, tmp_path):
    page = P.review_page([P.card(icons=[P.APPROVE])])
    rows = [{"page_id": i, "url": P.reviews_url(page=i), "html": page} for i in range(1, 41)]
    cores = spark.sparkContext.defaultParallelism
    P.snapshots(spark, rows).repartition(cores * 2).write.parquet(str(tmp_path / "snaps"))
    return read_snapshots(spark, str(tmp_path / "snaps"))


def test_flagship_has_one_python_pass_and_no_shuffle_below_it(spark, tmp_path):
    snaps = _many_splits(spark, tmp_path)
    assert snaps.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    plan = _plan(X.extract_company_reviews(snaps))
    assert plan.count("MapInArrow") == 1
    below = _below(plan, "MapInArrow")
    assert "Exchange" not in below
    assert "FileScan parquet" in below and "html" in below


def test_a_setting_spreads_pages_before_the_pass(spark, tmp_path):
    snaps = _many_splits(spark, tmp_path).coalesce(1)
    assert "Exchange" not in _below(_plan(X.extract_company_reviews(snaps)), "MapInArrow")
    spark.conf.set("emplens.pages.partitions", "4")
    try:
        assert "Exchange RoundRobinPartitioning(4)" in _below(_plan(X.extract_company_reviews(snaps)), "MapInArrow")
    finally:
        spark.conf.unset("emplens.pages.partitions")


def test_routing_reads_only_ids_and_urls(spark, tmp_path):
    plan = _plan(route_pages(_many_splits(spark, tmp_path)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "MapInArrow" not in plan
    assert "html" not in scan and "page_id" in scan and "url" in scan


def test_stored_pages_are_rid_of_copies_without_a_shuffle(spark, tmp_path):
    snaps = _many_splits(spark, tmp_path)
    delivered_twice = snaps.unionByName(snaps.where("page_id <= 3"))
    parsed = X.parsed_any(delivered_twice, sections=["reviews"], materialize=True)
    assert "Exchange hashpartitioning" not in _plan(parsed)
    assert sorted(r["page_id"] for r in parsed.select("page_id").collect()) == list(range(1, 41))
    cards = _plan(X.section_view(parsed, "reviews").select("page_id", "page.cards.title"))
    assert "app_state" not in cards


def test_only_repeated_pages_are_shuffled_when_loading(spark, tmp_path):
    snaps = _many_splits(spark, tmp_path)
    assert "Exchange" not in _plan(load_page_snapshots(snaps))
    loaded = load_page_snapshots(snaps.unionByName(snaps.where("page_id <= 3")))
    assert sorted(r["page_id"] for r in loaded.select("page_id").collect()) == list(range(1, 41))


def test_words_are_taken_from_each_review_once(spark):
    reviews = spark.createDataFrame([("E1", "long hours"), ("E2", "low pay")], "employer_code string, con string")
    assert _plan(H.distinctive_words(reviews)).count("Generate explode(") == 1
