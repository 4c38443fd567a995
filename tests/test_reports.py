"""Report jobs over the sf0.01 tables, checked against exact or brute-force pandas results."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from emplens.operators import analytics as A
from emplens.operators import catalog as C
from emplens.operators import extract as X
from emplens.operators import inventory as I
from emplens.operators.routing import path_of
from emplens.plans import jobs


@pytest.fixture(scope="module")
def snaps(spark, sf001):
    return jobs.snapshots_of(spark, sf001)


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_approx_cards_within_five_percent(spark, sf001):
    rows = X.review_rows(X.review_pages(jobs.snapshots_of(spark, sf001)))
    exact = {r["employer_code"]: r["n"] for r in rows.select(
        "employer_code", path_of("url").alias("p"), "pos").distinct().groupBy("employer_code").count()
        .withColumnRenamed("count", "n").collect()}
    approx = {r["employer_code"]: r["approx_cards"] for r in jobs.approx_reviews_per_company(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(approx[code] - n) <= 0.05 * n, code


def test_length_quantiles_within_one_percent_rank(spark, sf001):
    reviews = jobs.extract_company_reviews(spark, sf001).filter("pro IS NOT NULL").select("employer_code", "pro")
    lengths = reviews.toPandas()
    lengths["n"] = lengths["pro"].map(len)
    got = {r["employer_code"]: (r["p50"], r["p99"]) for r in jobs.approx_review_length_quantiles(spark, sf001).collect()}
    for code, group in lengths.groupby("employer_code"):
        values = sorted(group["n"])
        count = len(values)
        for q, value in zip((0.5, 0.99), got[code]):
            target = q * count
            ranks = [i for i, v in enumerate(values, start=1) if v == value]
            assert ranks, (code, q)
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * count), (code, q)


def test_review_summary_and_drift_match_brute_force(spark, sf001, snaps):
    rows = X.extract_company_reviews_corrected(snaps).toPandas()
    latest = set(A.latest_capture_per_url(snaps).toPandas()["page_id"])
    cur = rows[rows["page_id"].isin(latest)].copy()
    cur["r"] = pd.to_numeric(cur["rating"].str.strip(), errors="coerce")
    expected = {}
    for code, g in cur.groupby("employer_code"):
        mean = g["r"].mean() if g["r"].notna().any() else None
        expected[code] = (len(g), mean, (g["recommend"] == "Approve").mean(), (g["recommend"] == "Disapprove").mean())
    got = {r["employer_code"]: (r["reviews"], r["mean_rating"], r["approve_share"], r["disapprove_share"])
           for r in jobs.company_review_summary(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for code in expected:
        assert all(_close(a, b) for a, b in zip(got[code], expected[code])), code

    overall = X.overall_rating_rows(X.review_state_pages(snaps, first_only=True)).toPandas()
    overall = overall.sort_values(["fetched_at", "page_id"], na_position="first").groupby("employer_code").tail(1)
    published = dict(zip(overall["employer_code"], pd.to_numeric(overall["overall_rating"].str.strip(), errors="coerce")))
    drift = {r["employer_code"]: (r["published"], r["card_mean"], r["diff"])
             for r in jobs.rating_drift_check(spark, sf001).collect()}
    want = {c: (published[c], expected[c][1], expected[c][1] - published[c]) for c in expected
            if c in published and not pd.isna(published[c]) and expected[c][1] is not None}
    assert drift.keys() == want.keys()
    for code in want:
        assert all(_close(a, b) for a, b in zip(drift[code], want[code])), code


def test_salary_and_benefit_reports_match_brute_force(spark, sf001, snaps):
    sal = X.extract_company_salaries_corrected(snaps).toPandas()
    sal = sal[sal["job_title"].notna()].drop_duplicates(["page_id", "pos"])
    expected = {(c, t): (len(g), g["total_pay"].dropna().nunique()) for (c, t), g in sal.groupby(["employer_code", "job_title"])}
    got = {(r["employer_code"], r["job_title"]): (r["rows"], r["pay_values"])
           for r in jobs.salary_title_stats(spark, sf001).collect()}
    assert got == expected

    ben = X.benefit_rows(X.benefits_pages(snaps)).toPandas()
    ben = ben[ben["employment_status"].notna()]
    ben = ben.sort_values(["fetched_at", "page_id"], na_position="first").groupby(["employer_code", "employment_status"]).tail(1)
    want = {}
    for _, r in ben.iterrows():
        rating = pd.to_numeric(pd.Series([None if r["rating"] is None else r["rating"].strip()]), errors="coerce")[0]
        count = None
        if r["number_of_ratings"] is not None:
            digits = pd.Series([r["number_of_ratings"]]).str.extract(r"^\s*([0-9][0-9,]*)")[0][0]
            count = None if pd.isna(digits) else int(digits.replace(",", ""))
        want[(r["employer_code"], r["employment_status"])] = (None if pd.isna(rating) else float(rating), count)
    got = {(r["employer_code"], r["employment_status"]): (r["rating"], r["number_of_ratings"])
           for r in jobs.benefit_ratings_by_status(spark, sf001).collect()}
    assert got == want


def test_diversity_gap_matches_brute_force(spark, sf001, snaps):
    div = X.extract_company_diversity(snaps).toPandas()
    div["r"] = pd.to_numeric(div["overall_rating"].str.strip(), errors="coerce")
    div = div[div["r"].notna()]
    want = {c: (len(g), g["r"].max(), g["r"].min(), g["r"].max() - g["r"].min()) for c, g in div.groupby("employer_code")}
    got = {r["employer_code"]: (r["dialogs"], r["max_rating"], r["min_rating"], r["gap"])
           for r in jobs.diversity_gap(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for code in want:
        assert all(_close(a, b) for a, b in zip(got[code], want[code])), code


def test_review_volume_by_month_matches_brute_force(spark, sf001, snaps):
    rows = X.review_rows(X.review_pages(snaps), X.CORRECTED).select("page_id", "employer_code", "date", "rating").toPandas()
    latest = set(A.latest_capture_per_url(snaps).toPandas()["page_id"])
    cur = rows[rows["page_id"].isin(latest)].copy()
    day = pd.to_datetime(cur["date"].str.strip(), format="%b %d, %Y", errors="coerce")
    cur["month"] = day.dt.to_period("M").dt.start_time.dt.date
    cur["r"] = pd.to_numeric(cur["rating"].str.strip(), errors="coerce")
    want = {}
    for (code, month), g in cur.groupby(["employer_code", "month"], dropna=False):
        key = (code, None if pd.isna(month) else month)
        want[key] = (len(g), g["r"].mean() if g["r"].notna().any() else None)
    got = {(r["employer_code"], r["month"]): (r["reviews"], r["mean_rating"])
           for r in jobs.review_volume_by_month(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0] and _close(got[key][1], want[key][1]), key
    assert sum(v[0] for v in got.values()) == len(cur)


def test_industry_rating_summary_matches_brute_force(spark, sf001, snaps):
    keyed = C.extract_employer_keys(spark.read.parquet(f"{sf001}/catalog.parquet"))
    prof = C.type_company_profiles(keyed, keep=("employer_code",)).toPandas()
    prof = prof[prof["industry"].notna()][["employer_code", "industry", "hq_country"]].drop_duplicates()
    overall = X.overall_rating_rows(X.review_state_pages(snaps, first_only=True)).toPandas()
    overall = overall.sort_values(["fetched_at", "page_id"], na_position="first").groupby("employer_code").tail(1)
    overall["published"] = pd.to_numeric(overall["overall_rating"].str.strip(), errors="coerce")
    rated = prof.merge(overall[overall["published"].notna()][["employer_code", "published"]], on="employer_code")
    want = {(i, c): (len(g), g["published"].mean(), g["published"].min(), g["published"].max())
            for (i, c), g in rated.groupby(["industry", "hq_country"], dropna=False)}
    want = {(i, None if pd.isna(c) else c): v for (i, c), v in want.items()}
    got = {(r["industry"], r["hq_country"]): (r["companies"], r["mean_rating"], r["min_rating"], r["max_rating"])
           for r in jobs.industry_rating_summary(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0] and all(_close(a, b) for a, b in zip(got[key][1:], want[key][1:])), key


def test_company_scorecard_counts_match_entity_jobs(spark, sf001, snaps):
    got = {r["employer_code"]: r.asDict() for r in jobs.company_scorecard(spark, sf001).collect()}
    companies = {(r["employer_code"], r["slug"]) for r in
                 C.catalog_companies(spark.read.parquet(f"{sf001}/catalog.parquet")).collect()}
    assert {(c, v["slug"]) for c, v in got.items()} == companies
    extractors = {
        "reviews": X.extract_company_reviews, "salaries": X.extract_company_salaries,
        "interviews": X.extract_company_interviews, "benefits": X.extract_company_benefits,
        "diversity": X.extract_company_diversity,
    }
    for name, extract in extractors.items():
        counts = extract(snaps).groupBy("employer_code").count().toPandas()
        counts = dict(zip(counts["employer_code"], counts["count"]))
        for code, row in got.items():
            assert row[f"{name}_records"] == counts.get(code, 0), (name, code)
    published = {r["employer_code"]: r["published"] for r in A.newest_overall_ratings(
        X.overall_rating_rows(X.review_state_pages(snaps, first_only=True))).collect()}
    for code, row in got.items():
        assert _close(row["published"], published.get(code)), code


def test_benefit_rating_spread_matches_brute_force(spark, sf001):
    ratings = jobs.benefit_ratings_by_status(spark, sf001).toPandas()
    want = {}
    for code, g in ratings.groupby("employer_code"):
        rated = g["rating"].dropna()
        lo, hi = (rated.min(), rated.max()) if len(rated) else (None, None)
        want[code] = (len(g), len(rated), lo, hi, None if lo is None else hi - lo)
    got = {r["employer_code"]: (r["statuses"], r["rated_statuses"], r["min_rating"], r["max_rating"], r["spread"])
           for r in jobs.benefit_rating_spread(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for code in want:
        assert got[code][:2] == want[code][:2] and all(_close(a, b) for a, b in zip(got[code][2:], want[code][2:]))


def test_extraction_completeness_matches_brute_force(spark, sf001, snaps):
    latest = set(A.latest_capture_per_url(snaps).toPandas()["page_id"])
    extracted = {}
    for section, job in (("reviews", X.extract_company_reviews_corrected), ("salaries", X.extract_company_salaries_corrected),
                         ("interviews", X.extract_company_interviews_corrected)):
        rows = job(snaps).select("page_id", "employer_code").toPandas()
        rows = rows[rows["page_id"].isin(latest)]
        for code, n in rows.groupby("employer_code").size().items():
            extracted[(code, section)] = n
    totals = I.all_totals(snaps, I.CORRECTED).toPandas()
    totals = totals.sort_values(["fetched_at", "page_id"], na_position="first").groupby(["employer_code", "section"]).tail(1)
    declared = {(r["employer_code"], r["section"]): (None if pd.isna(r["total"]) else int(r["total"]))
                for _, r in totals.iterrows()}
    got = {(r["employer_code"], r["section"]): (r["declared_total"], r["extracted_rows"], r["completeness"])
           for r in jobs.extraction_completeness(spark, sf001).collect()}
    assert got.keys() == declared.keys() | extracted.keys()
    for key, (total, rows, ratio) in got.items():
        assert total == declared.get(key) and rows == extracted.get(key, 0), key
        assert _close(ratio, rows / total if total else None), key


def test_recapture_shards_cut_the_ordered_queue(spark, sf001):
    queue = sorted((tuple(r) for r in jobs.recapture_queue(spark, sf001).collect()),
                   key=lambda r: tuple(("" if v is None else "\x01" + v) for v in r[:3]))
    size = max(1, len(queue) // 8)
    want = sorted(r + (min(i // size + 1, 8),) for i, r in enumerate(queue))
    got = sorted(tuple(r) for r in jobs.recapture_shards(spark, sf001).collect())
    assert got == want


def test_review_ratings_by_location_match_brute_force(spark, sf001, snaps):
    rows = X.review_rows(X.review_pages(snaps), X.CORRECTED).select("page_id", "employer_code", "location", "rating").toPandas()
    latest = set(A.latest_capture_per_url(snaps).toPandas()["page_id"])
    cur = rows[rows["page_id"].isin(latest)].copy()
    cur["r"] = pd.to_numeric(cur["rating"].str.strip(), errors="coerce")
    want = {(c, None if pd.isna(loc) else loc): (len(g), g["r"].mean() if g["r"].notna().any() else None)
            for (c, loc), g in cur.groupby(["employer_code", "location"], dropna=False)}
    got = {(r["employer_code"], r["location"]): (r["reviews"], r["mean_rating"])
           for r in jobs.review_ratings_by_location(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0] and _close(got[key][1], want[key][1]), key
