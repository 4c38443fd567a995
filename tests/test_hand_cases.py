"""Hand-written cases for page counts, labels, review quirks and company status.

Each status case builds one company's captures of a single crawl run (all made up
for the test): three review pages, two salary pages, two interview pages and a
benefits index with two status pages, in crawl order.
"""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emplens.operators import catalog as C
from emplens.operators import extract as X
from emplens.operators import inventory as I
from emplens.operators import status as S

from . import pages as P

FOOTERS = [
    ("reviews", "1 - 5 of 5 Reviews", 1, 1),
    ("reviews", "1 - 10 of 14 Reviews", 1, 2),
    ("reviews", "1 - 10 of 15 Reviews", 2, 2),
    ("reviews", "1 - 10 of 25 Reviews", 2, 3),
    ("reviews", "1 - 10 of 1,234 Reviews", 123, 124),
    ("reviews", "No results", 1, 1),
    ("salaries", "1 - 20 of 6960", 348, 348),
    ("salaries", "1 - 20 of 6,960", 1, 348),
    ("interviews", "1 - 10 of 12,000", 999, 999),
]


def test_page_counts_from_footers(spark):
    rows = []
    for i, (section, text, _, _) in enumerate(FOOTERS, start=1):
        code = f"E{i}"
        if section == "reviews":
            rows.append({"page_id": i, "url": P.reviews_url(code=code), "html": P.review_page([], footer=text)})
        elif section == "salaries":
            rows.append({"page_id": i, "url": P.salaries_url(code=code), "html": P.salary_page([], text)})
        else:
            rows.append({"page_id": i, "url": P.interviews_url(code=code), "html": P.interview_page("", footer=text)})
    snaps = P.snapshots(spark, rows)
    ref = {r["employer_code"]: r["num_pages"] for r in I.page_counts(snaps).collect()}
    cor = {r["employer_code"]: r["num_pages"] for r in I.page_counts(snaps, I.CORRECTED).collect()}
    for i, (_, text, want_ref, want_cor) in enumerate(FOOTERS, start=1):
        assert (ref[f"E{i}"], cor[f"E{i}"]) == (want_ref, want_cor), text


def test_label_shapes(spark):
    schema = StructType([StructField("seq", LongType()), StructField("label", StringType())])
    labels = spark.createDataFrame([(1, "Acme Tools, Inc. (XCH:ACM)"), (2, "Birch Corp. (BIR)"),
                                    (3, "Cedar (Holdings) Ltd. (XCH:CED)"), (4, "Dune")], schema)
    got = sorted(tuple(r) for r in C.normalize_constituents(labels).collect())
    assert got == [(1, "Acme Tools, Inc", "ACM", None), (2, "Birch Corp.", "BIR", None),
                   (3, None, None, "split"), (4, None, None, "split")]


@pytest.mark.parametrize("values,ref,cor", [
    ("null, 3", (3, None), (None, 3)),
    ("0, 4.5, 2", (0, 4), (0, 4)),
])
def test_subrating_cases(spark, values, ref, cor):
    state = ",".join('{"ratingWorkLifeBalance":' + v.strip() + "}" for v in values.split(","))
    html = P.review_page([P.card(icons=[P.APPROVE]), P.card(icons=[P.APPROVE])], state=state)
    snaps = P.snapshots(spark, [{"page_id": 1, "url": P.reviews_url(), "html": html}])
    got_ref = [r[0] for r in X.extract_company_reviews(snaps).orderBy("pos").select("rating_work_life_balance").collect()]
    got_cor = [r[0] for r in X.extract_company_reviews_corrected(snaps).orderBy("pos")
               .select("rating_work_life_balance").collect()]
    assert (tuple(got_ref), tuple(got_cor)) == (ref, cor)


def test_no_state_script_and_reversed_title_classes(spark):
    reversed_title = P.card(icons=[P.APPROVE]).replace(
        f'class="{P.R}detailsLink {P.R}title"', f'class="{P.R}title {P.R}detailsLink"')
    html = f"<html><body>{reversed_title}{P.card(icons=[P.APPROVE])}</body></html>"
    snaps = P.snapshots(spark, [{"page_id": 1, "url": P.reviews_url(), "html": html}])
    rows = X.extract_company_reviews(snaps).orderBy("pos").collect()
    assert [r["title"] for r in rows] == [None, "Good place"]
    assert all(r["rating_work_life_balance"] is None for r in rows)


def _company(spark, fail=(), interview_footer=True, statuses=("FULL_TIME", "PART_TIME")):
    """One crawl run of company E1; ``fail`` names captures whose fetch timed out."""
    card = P.card(icons=[P.APPROVE])
    pages = [
        ("review1", P.reviews_url(page=1), P.review_page([card])),
        ("review2", P.reviews_url(page=2), P.review_page([card])),
        ("review3", P.reviews_url(page=3), P.review_page([card])),
        ("salary1", P.salaries_url(page=1), P.salary_page([P.salary_row()])),
        ("salary2", P.salaries_url(page=2), P.salary_page([P.salary_row()])),
        ("interview1", P.interviews_url(page=1), P.interview_page("", footer="1 - 10 of 20" if interview_footer else None)),
        ("interview2", P.interviews_url(page=2), P.interview_page("")),
        ("index", P.benefits_url(), P.benefits_page(options=[None, *statuses])),
    ] + [(f"benefit{i}", P.benefits_url(status=s), P.benefits_page()) for i, s in enumerate(statuses, start=1)]
    rows = []
    for page_id, (name, url, html) in enumerate(pages, start=1):
        failed = name in fail
        rows.append({"page_id": page_id, "url": url, "run_id": "r1",
                     "html": None if failed else html, "fetch_error": "timeout" if failed else None})
    return P.snapshots(spark, rows)


@pytest.mark.parametrize("case,kwargs,ref,cor", [
    ("everything succeeds", {}, 1004, 1004),
    ("review page 2 of 3 fails", {"fail": ("review2",)}, 1004, 999),
    ("last salary page fails", {"fail": ("salary2",)}, 1004, 1001),
    ("last benefits page fails", {"fail": ("benefit2",)}, 1003, 1003),
    ("last page of every section fails", {"fail": ("review3", "salary2", "interview2", "benefit2")}, 999, 999),
    ("benefits index has no statuses", {"statuses": ()}, 1004, 1004),
    ("interview footer missing", {"interview_footer": False}, -1, -1),
])
def test_company_status_cases(spark, case, kwargs, ref, cor):
    outcomes = S.classify_page_outcomes(_company(spark, **kwargs))
    got_ref = [r["status"] for r in S.company_status(S.section_outcomes(outcomes)).collect()]
    got_cor = [r["status"] for r in S.company_status_corrected(outcomes).collect()]
    assert (got_ref, got_cor) == ([ref], [cor]), case
