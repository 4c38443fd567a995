"""Standing tables: chosen folders, the work queue and crawl runs. All pages are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from emplens.plans import jobs

from . import pages as P

OVERVIEW = "https://www.jobreviews.example/Overview/Working-at-Acme-EI_I{}.11,15.htm"


@pytest.fixture
def root(spark, tmp_path):
    card, salary = P.card(icons=[P.APPROVE]), P.salary_row()
    rows = [
        {"page_id": 1, "url": P.reviews_url(page=1), "html": P.review_page([card, card]), "run_id": "r1"},
        {"page_id": 2, "url": P.salaries_url(page=1), "html": P.salary_page([salary]), "run_id": "r1"},
        # The review page again in a later run, with one card, and a page that failed.
        {"page_id": 3, "url": P.reviews_url(page=1), "html": P.review_page([card]), "run_id": "r2", "fetched_at": P.T0 + dt.timedelta(days=1)},
        {"page_id": 4, "url": P.reviews_url(page=2), "html": None, "fetch_error": "timeout", "run_id": "r2", "fetched_at": P.T0 + dt.timedelta(days=1)},
    ]
    P.snapshots(spark, rows + rows[:1]).write.parquet(f"{tmp_path}/snapshots.parquet")
    spark.createDataFrame([("a", "Acme", OVERVIEW.format("E100"), 0), ("b", "Bolt", OVERVIEW.format("E7"), 0), ("c", "Cobalt", None, 0),
                           ("d", "Acme", OVERVIEW.format("E100"), 1004)], "id string, name string, url string, status int"
                          ).write.parquet(f"{tmp_path}/work_status.parquet")
    spark.createDataFrame([("Dune", OVERVIEW.format("E8"), None), ("Dawn", OVERVIEW.format("E8"), None), ("Acme", OVERVIEW.format("E100"), None)],
                          "company_name string, url string, company_info string").write.parquet(f"{tmp_path}/catalog.parquet")
    return str(tmp_path)


def test_two_runs_append_to_the_same_tables(spark, root, tmp_path):
    target = f"{tmp_path}/out"
    assert jobs.extract_company_reviews(spark, root, target).count() == 3
    assert jobs.extract_company_reviews(spark, root, target).count() == 6
    outcomes = spark.read.parquet(f"{target}/reviews_outcomes")
    assert outcomes.count() == 2 * 5  # first pages have a probe and a page phase
    assert spark.read.parquet(f"{target}/reviews_rejects").exceptAll(outcomes.where("not ok")).count() == 0
    assert outcomes.where("not ok").count() == 2 * outcomes.where("not ok").select("page_id", "phase").distinct().count()


def test_only_chosen_companies_are_extracted(spark, root):
    chosen = spark.createDataFrame([("E7",)], "employer_code string")
    assert jobs.extract_company_reviews(spark, root, companies=chosen).count() == 0
    assert jobs.extract_company_salaries(spark, root, companies=spark.createDataFrame([("E100",)], "employer_code string")).count() == 1


def test_pending_companies_are_worked_through(spark, root, tmp_path):
    target = f"{tmp_path}/queue"
    got = {r["id"]: tuple(r)[1:] for r in jobs.process_pending_companies(spark, root, target).collect()}
    # E100: the newest capture of its first review page has one card; E7 has no captures; Cobalt has no code.
    assert got["a"][:5] == ("E100", 1, 1, 0, 0) and got["b"] == ("E7", 0, 0, 0, 0, 0) and got["c"] == (None, 0, 0, 0, 0, -1)
    assert set(got) == {"a", "b", "c"}
    status = {r["id"]: r["status"] for r in spark.read.parquet(f"{target}/work_status/v=000000000001").collect()}
    assert status == {"a": got["a"][5], "b": 0, "c": -1, "d": 1004}
    assert {r["page_id"] for r in spark.read.parquet(f"{target}/rejects").collect()} >= {4}


def test_a_load_writes_as_many_folders_for_many_runs_as_for_one_and_replaces_an_interrupted_one(spark, tmp_path):
    page = P.review_page([P.card(icons=[P.APPROVE] * 3)])
    rows = [{"page_id": i, "url": P.reviews_url(page=i), "html": page, "run_id": f"r{i:02}", "fetched_at": P.T0 + dt.timedelta(days=i)} for i in range(1, 13)]
    P.snapshots(spark, rows).write.parquet(f"{tmp_path}/snapshots.parquet")
    # Made up for the test: what an interrupted load left behind.
    spark.range(5).write.parquet(f"{tmp_path}/runs/reviews/load=1")
    got = jobs.load_crawl_runs(spark, str(tmp_path), f"{tmp_path}/runs").where("entity = 'reviews'").orderBy("run_no").collect()
    assert [(r["run_id"], r["added"], r["total"]) for r in got] == [(f"r{i:02}", 1, i) for i in range(1, 13)]
    assert [p.name for p in (tmp_path / "runs" / "reviews").iterdir() if p.is_dir()] == ["load=1"]
    assert spark.read.parquet(f"{tmp_path}/runs/reviews").count() == 12


def test_seeding_adds_each_new_company_once(spark, root, tmp_path):
    seeded = jobs.seed_work_queue(spark, root, f"{tmp_path}/work")
    new = [tuple(r) for r in seeded.where("id not in ('a', 'b', 'c', 'd')").collect()]
    assert [r[1:] for r in new] == [("Dawn", OVERVIEW.format("E8"), 0)]
    seeded.write.parquet(f"{tmp_path}/again/work_status.parquet")
    for name in ("catalog", "snapshots"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/again/{name}.parquet")
    assert jobs.seed_work_queue(spark, f"{tmp_path}/again").count() == seeded.count() == 5


def test_crawl_runs_load_once(spark, root, tmp_path):
    target = f"{tmp_path}/runs"
    first = sorted(tuple(r) for r in jobs.load_crawl_runs(spark, root, target).collect())
    reviews = [r for r in first if r[0] == "reviews"]
    assert reviews == [("reviews", 1, "r1", 2, 2), ("reviews", 2, "r2", 1, 3)]
    assert sorted(tuple(r) for r in jobs.load_crawl_runs(spark, root, target).collect()) == first
    assert spark.read.parquet(f"{target}/reviews").count() == 3
    assert {r["page_id"] for r in spark.read.parquet(f"{target}/rejects").collect()} >= {4}


def test_runs_without_an_id_or_rows_are_loaded_and_later_ones_added(spark, tmp_path):
    page = P.review_page([P.card(icons=[P.APPROVE] * 3)])
    # Made up for the test: captures without a run or a time, a run named like the one without an id, and a run of failed pages.
    rows = [{"page_id": 1, "run_id": None, "html": page}, {"page_id": 2, "run_id": "no run", "html": page, "fetched_at": None},
            {"page_id": 3, "run_id": "failed", "fetch_error": "timeout"}, {"page_id": 4, "run_id": "later", "html": page}]
    rows = [{"url": P.reviews_url(page=r["page_id"] + 1), **r} for r in rows]
    target = f"{tmp_path}/runs"
    for name, given in (("first", rows[:3] + rows[:1]), ("second", rows)):
        P.snapshots(spark, given).write.parquet(f"{tmp_path}/{name}/snapshots.parquet")
        got = jobs.load_crawl_runs(spark, f"{tmp_path}/{name}", target)
        reviews = [tuple(r)[1:] for r in got.where("entity = 'reviews'").orderBy("run_no").collect()]
        later = [(3, "later", 1, 2)] if name == "second" else []
        assert reviews == [(1, None, 1, 1), (2, "failed", 0, 1), *later, (3 + len(later), "no run", 1, 2 + len(later))]
    assert {r["run"] for r in spark.read.parquet(f"{target}/loaded/load=2").collect()} == {"run later"}
    assert got.count() == 4 * 5


def test_the_account_of_runs_does_not_read_the_snapshots_again(spark, root, tmp_path):
    files = jobs.load_crawl_runs(spark, root, f"{tmp_path}/runs").inputFiles()
    assert files and not [f for f in files if "snapshots.parquet" in f]


def test_pay_amounts_count_a_recaptured_page_once(spark, tmp_path):
    rows = [{"page_id": i, "url": P.salaries_url(page=1), "html": P.salary_page([P.salary_row(total=total), P.salary_row("Cook", "soon")]),
             "fetched_at": P.T0 + dt.timedelta(days=i)} for i, total in ((1, "$100K"), (2, "$50/hr"))]
    P.snapshots(spark, rows).write.parquet(f"{tmp_path}/snapshots.parquet")
    got = {r["job_title"]: (r["rows"], r["priced_rows"], r["median_total_usd"]) for r in jobs.salary_pay_amounts(spark, str(tmp_path)).collect()}
    assert got == {"Engineer": (1, 1, 104_000.0), "Cook": (1, 0, None)}
