"""Histories, distinctive words and rating drivers against small hand-made or brute-force results."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np

from emplens.operators import analytics as A
from emplens.operators import history as H
from emplens.operators import status as S
from emplens.plans import jobs

from . import pages as P

DAY = dt.datetime(2026, 3, 1)


def test_status_history_orders_runs_and_finds_the_first_complete_one(spark):
    statuses = spark.createDataFrame(
        [("b", "E1", 999), ("a", "E1", 1004), (None, "E1", -1), ("c", "E1", 1005), ("a", "E2", 1001), ("z", "E2", 1002)],
        "run_id string, employer_code string, status int")
    runs = spark.createDataFrame([("a", DAY + dt.timedelta(1)), ("b", DAY), (None, DAY + dt.timedelta(2)), ("c", None), ("z", None)],
                                 "run_id string, first_at timestamp_ntz")
    got = [tuple(r) for r in H.company_status_history(statuses, runs).orderBy("employer_code", "run_no").collect()]
    assert got == [("E1", 1, "b", 999, "a", 2), ("E1", 2, "a", 1004, "a", 2), ("E1", 3, None, -1, "a", 2), ("E1", 4, "c", 1005, "a", 2),
                   ("E2", 1, "a", 1001, None, None), ("E2", 2, "z", 1002, None, None)]


def test_rating_history_starts_a_period_at_every_change(spark):
    ratings = ["4", "4.0", "3.5", None, "3.5", "4.0"]
    rows = [("E1", r, DAY + dt.timedelta(i), 10 - i) for i, r in enumerate(ratings)] + [("E1", "1.0", None, 99)]
    df = spark.createDataFrame(rows, "employer_code string, overall_rating string, fetched_at timestamp_ntz, page_id long")
    got = [tuple(r) for r in H.company_rating_history(df).orderBy("period").collect()]
    assert got == [("E1", 1, 4.0, DAY, DAY + dt.timedelta(2), 2), ("E1", 2, 3.5, DAY + dt.timedelta(2), DAY + dt.timedelta(5), 2),
                   ("E1", 3, 4.0, DAY + dt.timedelta(5), None, 1)]


def test_distinctive_words_match_brute_force(spark):
    chance = random.Random(3)
    words = ["Pay", "pay", "long", "hours", "été", "boss", "noise", "a"]
    reviews = [(f"E{chance.choice([1, 1, 1, 2, 3])}", " ".join(chance.choices(words, k=chance.randint(0, 6)))) for _ in range(200)]
    total, size = len(reviews), Counter(c for c, _ in reviews)
    having = Counter((c, w) for c, t in reviews for w in {x.lower() for x in t.split()})
    everywhere = Counter()
    for (_, w), n in having.items():
        everywhere[w] += n
    expected = {}
    for (c, w), a in having.items():
        if a / size[c] <= everywhere[w] / total:
            continue
        cells = [(a, size[c], everywhere[w]), (size[c] - a, size[c], total - everywhere[w]),
                 (everywhere[w] - a, total - size[c], everywhere[w]),
                 (total - size[c] - everywhere[w] + a, total - size[c], total - everywhere[w])]
        expected.setdefault(c, []).append((-2 * sum(o * math.log(o * total / (r * k)) for o, r, k in cells if o), w, a))
    df = spark.createDataFrame(reviews + [("E9", None)], "employer_code string, con string")
    got = {}
    for r in H.distinctive_words(df, words=3).orderBy("employer_code", "rank").collect():
        got.setdefault(r["employer_code"], []).append((round(-r["score"], 9), r["word"], r["reviews"]))
    assert got == {c: [(round(s, 9), w, a) for s, w, a in sorted(rows)[:3]] for c, rows in expected.items()}


def test_reviews_without_a_company_count_among_the_others(spark):
    df = spark.createDataFrame([("E1", "pay pay"), ("E1", "pay"), ("E2", "boss"), (None, "pay boss"), (None, None), ("E3", None)],
                               "employer_code string, con string")
    got = {tuple(r)[:4] + (round(r["score"], 6),) for r in H.distinctive_words(df).collect()}
    assert got == {("E1", 1, "pay", 2, 1.726092), ("E2", 1, "boss", 1, 1.726092)}
    assert H.distinctive_words(df.where("con is null")).count() == 0


def test_complaints_come_from_the_newest_capture_of_a_page_and_count_once(spark, tmp_path):
    # Made up for the test: a page captured twice, one delivered twice, and one without cards.
    rows = [{"page_id": i, "url": P.reviews_url(code=code, page=page), "html": P.review_page([P.card(icons=[P.APPROVE], con=con)] if con else []),
             "fetched_at": P.T0 + dt.timedelta(days=i)}
            for i, code, page, con in ((1, "E1", 1, "noise"), (2, "E1", 1, "hours"), (3, "E2", 1, "pay"), (4, "E2", 2, None))]
    P.snapshots(spark, rows + rows[2:3]).write.parquet(f"{tmp_path}/snapshots.parquet")
    got = sorted(tuple(r)[:4] for r in jobs.distinctive_complaints(spark, str(tmp_path)).collect())
    assert got == [("E1", 1, "hours", 1), ("E2", 1, "pay", 1)]


def test_rating_drivers_match_least_squares(spark):
    chance = np.random.default_rng(2)
    x = chance.integers(0, 6, (300, 6))
    y = chance.integers(1, 6, 300)
    schema = "rating string, " + ", ".join(f"{name} int" for name in H.SUBRATINGS)
    df = spark.createDataFrame([(f" {v}.0", *map(int, row)) for v, row in zip(y, x)] + [("none", *[3] * 6), ("4", None, *[3] * 5)], schema)
    full = (x > 0).all(axis=1)
    design = np.column_stack([np.ones(full.sum()), x[full]])
    solved, (left,), _, _ = np.linalg.lstsq(design, y[full], rcond=None)
    got = {r["term"]: r for r in H.rating_drivers(df).collect()}
    assert np.allclose([got[t]["coefficient"] for t in ["intercept", *H.SUBRATINGS]], solved)
    assert got["intercept"]["reviews"] == full.sum()
    assert math.isclose(got["intercept"]["r_squared"], 1 - left / np.square(y[full] - y[full].mean()).sum())
    same = H.rating_drivers(df.where(df[H.SUBRATINGS[0]] == 3)).collect()
    assert {r["coefficient"] for r in same} == {None} and {r["r_squared"] for r in same} == {None}


def test_failures_are_counted_by_run_section_phase_and_kind(spark):
    rows = [("r1", "reviews", "page", False, "timeout"), ("r1", "reviews", "page", False, "timeout"), ("r1", "reviews", "probe", False, "timeout"),
            (None, "salaries", "page", False, "unexpected"), ("r1", "reviews", "page", True, None)]
    df = spark.createDataFrame(rows, "run_id string, section string, phase string, ok boolean, error_kind string")
    assert {tuple(r) for r in S.failure_breakdown(df).collect()} == {
        ("r1", "reviews", "page", "timeout", 2), ("r1", "reviews", "probe", "timeout", 1), (None, "salaries", "page", "unexpected", 1)}


def test_pay_texts_become_yearly_amounts(spark):
    pays = {"$50/hr": 104_000.0, "$5,000/mo": 60_000.0, "$216K": 216_000.0, "$1.2M": 1_200_000.0, "€50K": None, "soon": None, None: None}
    df = spark.createDataFrame([(p,) for p in pays], "pay string")
    assert {r["pay"]: r["usd"] for r in df.select("pay", A.yearly_usd(df["pay"]).alias("usd")).collect()} == pays


def test_equal_ratings_leave_nothing_to_explain(spark):
    rows = [("4.1", *(1 + (i * k) % 5 for k in range(1, 7))) for i in range(300)] + [("4.1", *(1 + (i * i * k + k) % 5 for k in range(1, 7))) for i in range(60)]
    same = H.rating_drivers(spark.createDataFrame(rows, ["rating", *H.SUBRATINGS])).collect()
    assert {r["r_squared"] for r in same} == {None} and {r["reviews"] for r in same} == {360}
