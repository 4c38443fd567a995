"""The work queue carried from job to job under one folder. All companies and pages are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from emplens.plans import jobs

from . import pages as P

OVERVIEW = "https://www.jobreviews.example/Overview/Working-at-Acme-EI_I{}.11,15.htm"
STATUS = "id string, name string, url string, status int"


@pytest.fixture
def root(spark, tmp_path):
    rows = [{"page_id": i, "url": url, "html": P.review_page([P.card(icons=[P.APPROVE])]), "run_id": "r1"}
            for i, url in ((1, P.reviews_url(page=1)), (2, P.reviews_url(page=2)))]
    P.snapshots(spark, rows).write.parquet(f"{tmp_path}/snapshots.parquet")
    spark.createDataFrame([("b", "Bolt", OVERVIEW.format("E7"), 0), ("d", "Dusk", OVERVIEW.format("E9"), 0)], STATUS).write.parquet(
        f"{tmp_path}/work_status.parquet")
    # E100 has captures, but the queue learns of it only by seeding.
    spark.createDataFrame([("Acme", OVERVIEW.format("E100"), None)], "company_name string, url string, company_info string").write.parquet(
        f"{tmp_path}/catalog.parquet")
    spark.createDataFrame([("d", 1001, dt.datetime(2020, 1, 1), 1), ("seed-E100", 0, dt.datetime(2020, 1, 1), 2), ("nobody", 5, P.T0, 3)],
                          "id string, status int, ts timestamp_ntz, seq bigint").write.parquet(f"{tmp_path}/status_updates.parquet")
    return str(tmp_path)


def _status(rows) -> dict:
    return {r["id"]: r["status"] for r in rows.collect()}


def test_seeding_processing_and_merging_continue_one_queue(spark, root, tmp_path):
    queue = f"{tmp_path}/queue"
    assert _status(jobs.seed_work_queue(spark, root, queue)) == {"b": 0, "d": 0, "seed-E100": 0}
    first = {r["id"]: r for r in jobs.process_pending_companies(spark, root, queue).collect()}
    assert set(first) == {"b", "d", "seed-E100"} and first["seed-E100"]["reviews"] == 2
    done = first["seed-E100"]["status"]
    assert done not in (0, 1)

    # Again: only companies without captures are still pending, and no row is added.
    assert set(_status(jobs.process_pending_companies(spark, root, queue))) == {"b", "d"}
    assert jobs.processed_records(spark, queue, "reviews").count() == 2

    # The update of 2020 for the processed company is older than its result. Merging and seeding again change nothing more.
    merged = _status(jobs.merge_work_status(spark, root, queue))
    assert merged["seed-E100"] == done and set(merged) == {"b", "d", "seed-E100"}
    assert _status(jobs.merge_work_status(spark, root, queue)) == merged == _status(jobs.seed_work_queue(spark, root, queue))


def test_claims_are_not_given_out_twice_and_can_be_processed(spark, root, tmp_path):
    queue = f"{tmp_path}/queue"
    jobs.seed_work_queue(spark, root, queue)
    claimed = [jobs.select_pending_companies(spark, root, 2, queue), jobs.select_pending_companies(spark, root, 2, queue)]
    assert [sorted(_status(rows)) for rows in claimed] == [["b", "d"], ["seed-E100"]]
    assert jobs.select_pending_companies(spark, root, 2, queue).count() == 0
    assert jobs.process_pending_companies(spark, root, queue).count() == 0
    assert [r["reviews"] for r in jobs.process_pending_companies(spark, root, queue, claimed[1]).collect()] == [2]
    assert jobs.process_pending_companies(spark, root, queue, claimed[1]).count() == 0
    assert jobs.processed_records(spark, queue, "reviews").count() == 2


def test_progress_of_runs_updates_the_queue(spark, root, tmp_path):
    queue = f"{tmp_path}/queue"
    jobs.seed_work_queue(spark, root, queue)
    reached = {r["employer_code"]: r["status"] for r in jobs.track_company_progress(spark, root, queue).collect()}
    assert _status(jobs.seed_work_queue(spark, root, queue)) == {"b": 0, "d": 0, "seed-E100": reached["E100"]}
