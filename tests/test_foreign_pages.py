"""Foreign pages: real-world HTML without the review site's markup, captured under every
section's URL. Every job must finish, and nothing may be read from markup that is not there.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emplens.operators import extract as X
from emplens.operators import inventory as I
from emplens.operators import status as S
from emplens.sources.snapshots import conform_snapshots

HOST = "https://www.jobreviews.example"
SECTION_URLS = [
    ("reviews", HOST + "/Reviews/P{id}-Reviews-E{id}_P1.htm?filter.iso3Language=eng"),
    ("salaries", HOST + "/Salary/P{id}-Salaries-E{id}_P1.htm"),
    ("interviews", HOST + "/Interview/P{id}-Interview-Questions-E{id}_P1.htm"),
    ("index", HOST + "/Benefits/P{id}-Benefits-E{id}.htm"),
    ("benefits", HOST + "/Benefits/P{id}-Benefits-E{id}.htm?filter.employmentStatus=REGULAR"),
    ("diversity", HOST + "/Culture/P{id}-DEI-E{id}.htm"),
    ("directory", HOST + "/Reviews/index.htm?overall_rating_low=0&page={id}&filterType=RATING_OVERALL"),
    ("overview", HOST + "/Overview/Working-at-P{id}-EI_IE{id}.11,13.htm"),
]


@pytest.fixture(scope="module")
def foreign(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    parts = []
    for k, (name, template) in enumerate(SECTION_URLS):
        url = F.replace(F.lit(template), F.lit("{id}"), F.col("page_id").cast("string"))
        parts.append(pages.select(
            (F.col("page_id") * 10 + k).alias("page_id"), url.alias("url"), "html",
            F.when(F.lit(name == "overview"), F.concat(F.lit("Company "), F.col("page_id").cast("string")))
            .alias("query_name")))
    snaps = parts[0]
    for part in parts[1:]:
        snaps = snaps.unionByName(part)
    return conform_snapshots(snaps).cache()


def test_routes_every_capture(foreign):
    assert foreign.count() == 250 * len(SECTION_URLS)


def test_record_jobs_read_nothing(foreign):
    for job in (X.extract_company_reviews, X.extract_company_reviews_corrected, X.extract_review_cards,
                X.extract_company_salaries, X.extract_company_salaries_corrected, X.extract_company_interviews,
                X.extract_company_interviews_corrected, X.extract_company_diversity, X.extract_directory_links):
        assert job(foreign).count() == 0, job.__name__


def test_page_level_jobs_give_empty_values(foreign):
    benefits = X.extract_company_benefits(foreign).collect()
    assert len(benefits) == 250
    assert all(r["employment_status"] == "REGULAR" and r["rating"] is None and r["number_of_ratings"] is None
               for r in benefits)
    options = X.benefit_filter_options(foreign).collect()
    assert len(options) == 250 and all(r["countries"] == [] and r["statuses"] == [] for r in options)
    states = X.extract_app_state(foreign).collect()
    assert len(states) == 250 and all(r["app_state"] == "" for r in states)
    overall = X.extract_overall_ratings(foreign).collect()
    assert len(overall) == 250 and all(v is None for r in overall for k, v in r.asDict().items()
                                       if k not in ("page_id", "employer_code", "slug"))
    lookups = X.extract_company_overviews(foreign).collect()
    assert len(lookups) == 250 and all(r["url"] is None and r["company_info"] is None for r in lookups)
    totals = I.review_totals(foreign).collect()
    assert all(r["total"] is None and r["extract_error"] == "no_footer" for r in totals)


def test_outcomes_mark_missing_markup(foreign):
    outcomes = S.classify_page_outcomes(foreign)
    bad = {(r["section"], r["phase"], r["error_kind"]) for r in outcomes.filter(~F.col("ok")).collect()}
    assert ("reviews", "probe", "element_not_found") in bad
    assert ("reviews", "page", "element_not_found") in bad
    assert ("interviews", "probe", "element_not_found") in bad
    assert ("directory", "page", "element_not_found") in bad
    assert ("diversity", "page", "unexpected") in bad
    assert outcomes.count() == 250 * (len(SECTION_URLS) + 1)
