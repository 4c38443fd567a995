"""Page counts, page plans, section and company status, and the work-status store.

Companies, runs, ids and captures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emplens.functions import site
from emplens.operators import extract as X
from emplens.operators import inventory as I
from emplens.operators import status as S
from emplens.operators.routing import route_columns
from emplens.plans import jobs

from . import pages as P

OUTCOME_SCHEMA = ("page_id bigint, run_id string, url string, section string, phase string, "
                  "employer_code string, fetched_at timestamp_ntz, ok boolean, error_kind string")


def outcomes(spark, rows):
    """rows: (page_id, run, section, phase, code, seconds, ok)."""
    data = [(pid, run, f"u{pid}", section, phase, code, P.T0 + dt.timedelta(seconds=sec), ok,
             None if ok else "timeout") for pid, run, section, phase, code, sec, ok in rows]
    return spark.createDataFrame(data, OUTCOME_SCHEMA)


def test_page_counts_rounding_and_limits(spark):
    totals = spark.createDataFrame(
        [("reviews", 14), ("reviews", 15), ("reviews", 25), ("reviews", None), ("reviews", 0), ("reviews", 4),
         ("salaries", 30), ("salaries", 6960), ("interviews", 25), ("interviews", 123456)],
        "section string, total bigint")
    ref = [r["num_pages"] for r in I.page_count_rows(totals).collect()]
    assert ref == [1, 2, 2, 1, 1, 1, 2, 348, 2, 999]
    cor = [r["num_pages"] for r in I.page_count_rows(totals, I.CORRECTED).collect()]
    assert cor == [2, 2, 3, 1, 1, 1, 2, 348, 3, 999]


def test_expand_urls_invert_routing(spark):
    counts = spark.createDataFrame([("reviews", "Acme", "E1", 3), ("salaries", "Bolt-ä", "E22", 1)],
                                   "section string, slug string, employer_code string, num_pages int")
    rows = I.expand_page_rows(counts)
    routed = rows.select("section", "slug", "employer_code", "page_no",
                         *[c.alias("r_" + n) for n, c in route_columns("url").items()])
    got = [tuple(r) for r in routed.orderBy("section", "page_no").collect()]
    assert [g[3] for g in got] == [1, 2, 3, 1]
    for section, slug, code, page_no, r_section, r_slug, r_code, r_page in got:
        assert (section, slug, code, page_no) == (r_section, r_slug, r_code, r_page)


def test_plan_expected_pages_and_missing(spark):
    cat = spark.createDataFrame(
        [("Acme", "https://www.jobreviews.example/Overview/Working-at-Acme-EI_IE1.11,15.htm", None),
         ("Acme again", "https://www.jobreviews.example/Overview/Working-at-Acme-EI_IE1.11,15.htm", None)],
        StructType([StructField(n, StringType()) for n in ("company_name", "url", "company_info")]))
    review1 = P.review_page([P.card(icons=[P.APPROVE])], footer="1 - 10 of 25 Reviews")
    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": P.reviews_url(code="E1"), "html": review1},
        {"page_id": 2, "url": P.reviews_url(code="E1", page=2, host="https://jobreviews.example"), "html": review1},
        {"page_id": 3, "url": P.benefits_url(code="E1"), "html": P.benefits_page(options=[None, "FULL_TIME"])},
        {"page_id": 4, "url": P.salaries_url(code="E1"), "html": None, "fetch_error": "timeout"},
    ])
    parsed = X.parsed_any(snaps)
    expected = I.plan_expected_pages(cat, parsed=parsed)
    plan = sorted((r["section"], r["page_no"], r["employment_status"]) for r in expected.collect())
    assert plan == [("benefits", None, "FULL_TIME"), ("interviews", 1, None), ("reviews", 1, None),
                    ("reviews", 2, None), ("salaries", 1, None)]
    outs = S.outcomes_from_parsed(parsed)
    missing = sorted((r["section"], r["page_no"]) for r in I.missing_pages(expected, outs).collect())
    assert missing == [("benefits", None), ("interviews", 1), ("salaries", 1)]
    queue = {(r["section"], r["reason"]) for r in I.recapture_queue(expected, outs).collect()}
    assert queue == {("benefits", "missing"), ("interviews", "missing"), ("salaries", "failed")}
    cover = {(r["section"], r["expected"], r["captured"]) for r in I.company_coverage(expected, outs).collect()}
    assert cover == {("reviews", 2, 2), ("salaries", 1, 0), ("interviews", 1, 0)}


def test_outcome_phases_and_error_kinds(spark):
    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": P.reviews_url(), "html": P.review_page([P.card(icons=[P.APPROVE])])},
        {"page_id": 2, "url": P.reviews_url(page=2), "html": P.review_page([P.card(icons=None)], footer=None)},
        {"page_id": 3, "url": P.interviews_url(), "html": P.interview_page("", footer=None)},
        {"page_id": 4, "url": P.salaries_url(), "html": None, "fetch_error": "driver"},
        {"page_id": 5, "url": P.HOST + "/elsewhere", "html": "<p>x</p>"},
    ])
    got = sorted((r["page_id"], r["phase"], r["ok"], r["error_kind"]) for r in S.classify_page_outcomes(snaps).collect())
    assert got == [
        (1, "page", True, None), (1, "probe", True, None),
        (2, "page", False, "unexpected"),
        (3, "probe", False, "element_not_found"),
        (4, "page", False, "driver"),
    ]


def test_section_and_company_status_rules(spark):
    rows = [
        # run r1, E1: reviews probe ok, last page ok though an earlier one failed; salaries last page failed.
        (1, "r1", "reviews", "probe", "E1", 1, True), (1, "r1", "reviews", "page", "E1", 1, True),
        (2, "r1", "reviews", "page", "E1", 2, False), (3, "r1", "reviews", "page", "E1", 3, True),
        (4, "r1", "salaries", "page", "E1", 4, True), (5, "r1", "salaries", "page", "E1", 5, False),
        (6, "r1", "interviews", "probe", "E1", 6, True), (7, "r1", "interviews", "page", "E1", 7, True),
        # run r1, E2: interview probe failed -> aborted.
        (8, "r1", "reviews", "probe", "E2", 8, True), (8, "r1", "reviews", "page", "E2", 8, True),
        (9, "r1", "interviews", "probe", "E2", 9, False),
        # NULL run, E3: only a failed review page -> started.
        (10, None, "reviews", "page", "E3", 10, False),
    ]
    outs = outcomes(spark, rows)
    sections = {(r["run_id"], r["employer_code"], r["section"]): (r["ok"], r["aborted"], r["pages"], r["failed"])
                for r in S.section_outcomes(outs).collect()}
    assert sections[("r1", "E1", "reviews")] == (True, False, 3, 1)
    assert sections[("r1", "E1", "salaries")] == (False, False, 2, 1)
    assert sections[("r1", "E2", "interviews")] == (True, True, 0, 0)
    status = {(r["run_id"], r["employer_code"]): r["status"] for r in S.company_status(S.section_outcomes(outs)).collect()}
    assert status == {("r1", "E1"): 1003, ("r1", "E2"): -1, (None, "E3"): 999}
    corrected = {(r["run_id"], r["employer_code"]): r["status"] for r in S.company_status_corrected(outs).collect()}
    # E1: reviews had a failed page, so nothing is complete.
    assert corrected == {("r1", "E1"): 999, ("r1", "E2"): -1, (None, "E3"): 999}
    progress = {(r["run_id"], r["employer_code"]): r["status"] for r in S.crawl_progress(outs).collect()}
    # E3 has review pages but no probe capture: the crawler would have aborted.
    # E1 has no benefits capture, and a section without pages counts as done.
    assert progress == {("r1", "E1"): 1004, ("r1", "E2"): -1, (None, "E3"): -1}


def test_corrected_status_stops_before_first_failed_section(spark):
    rows = [(1, "r", "reviews", "page", "E1", 1, True), (2, "r", "salaries", "page", "E1", 2, True),
            (3, "r", "interviews", "page", "E1", 3, False), (4, "r", "benefits", "page", "E1", 4, True),
            (5, "r", "reviews", "page", "E2", 5, True), (6, "r", "benefits", "page", "E2", 6, True)]
    got = {r["employer_code"]: r["status"] for r in S.company_status_corrected(outcomes(spark, rows)).collect()}
    assert got == {"E1": 1002, "E2": 1004}


def test_status_updates_last_wins_and_idempotent(spark):
    ws = spark.createDataFrame([("a", "A", None, 0), ("b", "B", "u", 0), ("c", "C", None, 1004)],
                               "id string, name string, url string, status int")
    t = P.T0
    ups = spark.createDataFrame([
        ("a", 1, t, 5), ("a", 999, t, 7), ("a", 1001, t - dt.timedelta(days=2), 9),
        ("b", -1, t, 1), ("b", -1, t, 1), ("zzz", 1, t, 3),
    ], "id string, status int, ts timestamp_ntz, seq bigint")
    once = S.apply_status_updates(ws, ups)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [("a", "A", None, 999), ("b", "B", "u", -1), ("c", "C", None, 1004)]
    twice = sorted(tuple(r) for r in S.apply_status_updates(once, ups).collect())
    assert twice == got
    pending = S.select_pending(ws.union(spark.createDataFrame([("0", "Z", None, 0)], ws.schema)), 2)
    assert [r["id"] for r in pending.collect()] == ["0", "a"]


def test_run_summary_counts_each_page_once(spark):
    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": "u", "html": "x", "run_id": "r"},
        {"page_id": 1, "url": "u", "html": "x", "run_id": "r"},
        {"page_id": 2, "url": "u", "html": None, "run_id": "r", "fetched_at": P.T0 + dt.timedelta(seconds=90.5)},
        {"page_id": 3, "url": "u", "html": "x", "run_id": "r", "fetch_error": "timeout", "fetched_at": None},
        {"page_id": 4, "url": "u", "html": "x", "run_id": None, "fetched_at": None},
    ])
    got = {r["run_id"]: (r["pages"], r["failed"], r["elapsed_seconds"]) for r in S.run_summary(snaps).collect()}
    assert got == {"r": (3, 2, 89), None: (1, 0, None)}


def test_status_codes_cover_the_store(spark):
    codes = {site.STATUS_PENDING, site.STATUS_CLAIMED, site.STATUS_STARTED, site.STATUS_ABORTED,
             *site.SECTION_DONE_CODE.values()}
    assert codes == {0, 1, 999, -1, 1001, 1002, 1003, 1004, 1005}
    claims = S.claim_updates(spark.createDataFrame([("a",)], "id string"), F.lit(P.T0))
    assert [(r["id"], r["status"]) for r in claims.collect()] == [("a", 1)]


def test_missing_directory_pages(spark):
    listing = '<html><body><div id="Explore"></div><a data-test="cell-Reviews-url" href="/x">x</a></body></html>'

    def url(n):
        return P.HOST + f"/Reviews/index.htm?overall_rating_low=0&page={n}&filterType=RATING_OVERALL"

    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": url(1), "html": listing},
        {"page_id": 2, "url": url(2), "html": listing.replace("Explore", "Elsewhere")},
        {"page_id": 3, "url": url(3), "html": None, "fetch_error": "timeout"},
        {"page_id": 4, "url": url(3), "html": None, "fetch_error": "driver"},
    ])
    got = sorted(tuple(r) for r in I.missing_directory_pages(snaps, pages=4).collect())
    assert got == [(2, url(2), 1), (3, url(3), 2), (4, url(4), 0)]
    assert [r["url"] for r in I.directory_urls(spark, 2).collect()] == [url(1), url(2)]


def test_elapsed_seconds_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30, 0, 900000))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(S.elapsed_seconds(F.col("a"), F.col("b"))).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_light_pass_gives_the_same_outcomes_and_plans(spark, sf001, odd):
    for root in (sf001, odd):
        snaps = jobs.snapshots_of(spark, root)
        catalog = spark.read.parquet(f"{root}/catalog.parquet")
        full, light = X.parsed_any(snaps), X.parsed_any(snaps, light=True)
        assert sorted(map(tuple, S.outcomes_from_parsed(full).collect())) == \
            sorted(map(tuple, S.outcomes_from_parsed(light).collect()))
        assert sorted(map(tuple, I.plan_expected_pages(catalog, parsed=full).collect()), key=repr) == \
            sorted(map(tuple, I.plan_expected_pages(catalog, parsed=light).collect()), key=repr)


def test_no_pending_companies_is_a_valid_empty_selection(spark):
    ws = spark.createDataFrame([("a", "A", None, 1004), ("b", "B", None, -1)], "id string, name string, url string, status int")
    assert S.select_pending(ws, 100).count() == 0


def test_progress_updates_work_status_from_each_companys_latest_run(spark):
    rows = [
        # E1: run r1 finished reviews only; the later run r2 aborted on the interview probe.
        (1, "r1", "reviews", "probe", "E1", 1, True), (1, "r1", "reviews", "page", "E1", 1, True),
        (2, "r2", "reviews", "probe", "E1", 50, True), (2, "r2", "reviews", "page", "E1", 50, True),
        (3, "r2", "interviews", "probe", "E1", 51, False),
        # E9 is not in the work-status table.
        (4, "r1", "reviews", "probe", "E9", 4, True), (4, "r1", "reviews", "page", "E9", 4, True),
    ]
    progress = S.crawl_progress(outcomes(spark, rows))
    runs = {(r["run_id"], r["employer_code"]): r["status"] for r in progress.collect()}
    assert runs == {("r1", "E1"): 1004, ("r2", "E1"): -1, ("r1", "E9"): 1004}
    ws = spark.createDataFrame([
        ("a", "Acme", "https://www.jobreviews.example/Overview/Working-at-Acme-EI_IE1.11,15.htm", 1),
        ("b", "Bolt", "https://www.jobreviews.example/Overview/Working-at-Bolt-EI_IE2.11,15.htm", 0),
        ("c", "Cobalt", None, 999),
    ], "id string, name string, url string, status int")
    got = sorted((r["id"], r["status"]) for r in S.update_work_status_from_progress(ws, progress).collect())
    assert got == [("a", -1), ("b", 0), ("c", 999)]
