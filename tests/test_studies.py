"""Studies of crawls and reviews against plain versions of their rules. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from math import log

import pytest
from pyspark.sql import functions as F

from emplens.operators import review_changes as R
from emplens.operators import timelines as T
from emplens.operators.names import misspelled_names

START = dt.datetime(2026, 3, 1)


def minutes(n):
    return None if n is None else START + dt.timedelta(minutes=n)


@pytest.mark.parametrize("span", ["hour", "month"])
def test_status_at_capture_is_that_of_the_newest_earlier_update(spark, span):
    chance = random.Random(4)
    url = "https://x.example/Overview/Working-at-A-EI_IE{}.11,12.htm"
    work = [("a", url.format(1)), ("b", url.format(1)), ("c", url.format(2)), ("d", None)]
    updates = [(chance.choice("abcdz"), chance.randint(0, 9), minutes(30 * chance.randint(0, 40)), seq) for seq in range(60)]
    captures = [(i, f"E{chance.randint(1, 3)}", minutes(chance.choice([None, *(15 * n for n in range(90))]))) for i in range(80)]
    expected = set()
    for page, code, at in captures:
        for company in {"E1": "ab", "E2": "c", "E3": ""}[code]:
            known = [(ts, seq, status) for i, status, ts, seq in updates if i == company and at and ts <= at]
            ts, _, status = max(known, default=(None, None, None))
            expected.add((page, company, code, at, status, ts))
    got = T.status_at_capture(
        spark.createDataFrame(captures, "page_id long, employer_code string, fetched_at timestamp_ntz"),
        spark.createDataFrame(work, "id string, url string"),
        spark.createDataFrame(updates + updates[:9], "id string, status int, ts timestamp_ntz, seq long"), span).collect()
    assert len(got) == len(expected) and {tuple(row) for row in got} == expected


def test_overlapping_runs_are_found_once_each(spark):
    chance = random.Random(5)
    rows = [(i, f"E{chance.randint(1, 3)}", f"/p{chance.randint(1, 9)}", chance.choice(["r1", "r2", "r3", "r4", None]),
             minutes(chance.choice([None, chance.randint(0, 9000)]))) for i in range(60)]
    df = spark.createDataFrame(rows, "page_id long, employer_code string, path string, run_id string, fetched_at timestamp_ntz")
    expected = set()
    used = [row for row in rows if row[3] and row[4]]
    for code in {row[1] for row in used}:
        times, pages = {}, {}
        for _, c, path, run, at in used:
            if c == code:
                times.setdefault(run, []).append(at)
                pages.setdefault(run, set()).add(path)
        for a, b in itertools.combinations(sorted(times), 2):
            first, last = max(min(times[a]), min(times[b])), min(max(times[a]), max(times[b]))
            if first <= last:
                expected.add((code, a, b, first, last, len(pages[a] & pages[b])))
    got = T.overlapping_runs(df).collect()
    assert expected and len(got) == len(expected) and {tuple(row) for row in got} == expected


def test_unfinished_companies_count_while_they_are_followed(spark):
    # Needed 1, 1, 2 and 4 runs; two were never completed in 2 and 3 runs.
    history = [("A", 1, 1), ("B", 1, 1), ("B", 2, 1), ("C", 1, 2), ("C", 2, 2), ("D", 4, 4), ("E", 2, None), ("F", 3, None), (None, 9, 9)]
    got = T.runs_to_completion(spark.createDataFrame(history, "employer_code string, run_no int, runs_needed int")).orderBy("run_no").collect()
    assert [tuple(row)[:3] for row in got] == [(1, 6, 2), (2, 4, 1), (3, 2, 0), (4, 1, 1)]
    assert [row["incomplete_share"] for row in got] == pytest.approx([4 / 6, 4 / 6 * 3 / 4, 1 / 2, 0])


def test_shared_pages_come_from_summaries_alone(spark):
    rows = [("r1", f"https://x.example/{i}", minutes(i)) for i in range(50)] + [(None, f"http://y.example/{i}", None) for i in range(40, 70)]
    rows += [("r0", f"https://x.example/{i}", minutes(100)) for i in range(20)] + rows[:5]
    summaries = T.run_page_summaries(spark.createDataFrame(rows, "run_id string, url string, fetched_at timestamp_ntz"))
    got = sorted(map(tuple, T.pages_shared_by_runs(summaries).collect()))
    assert got == [(2, "r0", "r1", 50, 20), (3, None, "r0", 50, 0)]


def sightings(spark, captures):
    """Captures are (page_id, minute, [(review_id, con)]) of one company."""
    rows = []
    for page, at, reviews in captures:
        ids = [None, *(r for r, _ in reviews), None]
        rows += [("E1", r, (minutes(at), page), ids[i], ids[i + 2], "5", None, "p", con) for i, (r, con) in enumerate(reviews)]
    return spark.createDataFrame(rows, "employer_code string, review_id long, seen struct<fetched_at:timestamp_ntz,page_id:long>, above long, below long, "
                                       "rating string, title string, pro string, con string")


def test_edits_and_removals_are_told_from_moves(spark):
    first = [(1, 0, [(10, "a"), (11, "b"), (12, None), (13, "d")]), (2, 1, [(14, "e"), (15, "f")])]
    # 9 is new and pushes 13 to the next page; 11 is taken down; 12 is edited, 14 back and forth.
    second = [(3, 60, [(9, "n"), (10, "a"), (12, "C")]), (4, 61, [(13, "d"), (14, "E"), (15, "f")])]
    third = [(5, 90, [(9, "n"), (10, "a"), (12, "C")]), (6, 91, [(13, "d"), (14, "e"), (15, "f")])]
    got = R.edited_reviews(sightings(spark, [*third, *first, *second])).collect()
    assert {(r["review_id"], r["page_id"], r["change"], r["old_con"], r["new_con"], r["new_rating"]) for r in got} == {
        (11, 3, "removed", "b", None, None), (12, 3, "edited", None, "C", "5"), (14, 4, "edited", "e", "E", "5"), (14, 6, "edited", "E", "e", "5")}


def test_sightings_need_an_id_for_every_card(spark):
    card = ("5", "t", "p", "c")
    rows = [("E1", 1, minutes(0), ('{"reviewId":7},{"reviewId": 8}', None, [card, card])), ("E1", 2, minutes(0), ('{"reviewId":7}', None, [card, card])),
            ("E1", 3, None, ('{"reviewId":7}', None, [card])), ("E1", 4, minutes(0), (None, None, [card]))]
    pages = spark.createDataFrame(rows, "employer_code string, page_id long, fetched_at timestamp_ntz, page struct<app_state:string,parse_error:string,"
                                        "cards:array<struct<rating:string,title:string,pro:string,con:string>>>")
    got = {(r["review_id"], r["seen"]["page_id"], r["above"], r["below"]) for r in R.review_sightings(pages).collect()}
    assert got == {(7, 1, None, 8), (8, 1, 7, None)}


@pytest.mark.parametrize("seed", range(40))
def test_cuts_cost_least(seed):
    chance = random.Random(seed)
    months = []
    for _ in range(chance.randint(1, 8)):
        ratings = chance.choices([1, 2, 5], k=chance.randint(1, 4))
        months.append((len(ratings), sum(ratings), sum(r * r for r in ratings)))
    penalty = chance.choice([0, 0.5, 3])

    def cost(cuts):
        total = penalty * len(cuts)
        for a, b in zip([0, *cuts], [*cuts, len(months)]):
            n, s, q = (sum(c) for c in zip(*months[a:b]))
            total += q - s * s / n
        return round(total, 7)

    every = [list(cuts) for k in range(len(months)) for cuts in itertools.combinations(range(1, len(months)), k)]
    assert R.cheapest_cuts(months, penalty) == min(every, key=lambda cuts: (cost(cuts), len(cuts), cuts))


def test_a_lasting_shift_parts_the_ratings(spark):
    shift = [("E1", f" {5 if year < 2024 else 2}.0 ", f"{month} {day}, {year}") for year in range(2022, 2026) for month in ("Jan", "Jul") for day in (3, 14)]
    flat = [("E2", "4.1", f"Feb 2, {year}") for year in range(2015, 2026)]
    odd = [("E1", "n/a", "Jan 5, 2026"), ("E1", "1.0", "2026-01-05"), ("E1", None, None), ("E3", "x", "Jan 5, 2026"), ("E1", "1.0", "Feb 31, 2026")]
    got = R.rating_change_points(spark.createDataFrame(shift + flat + odd, "employer_code string, rating string, date string")).collect()
    day = dt.date
    assert {(*tuple(r)[:5], round(r["mean_rating"], 9)) for r in got} == {
        ("E1", 1, day(2022, 1, 1), day(2023, 7, 1), 8, 5.0), ("E1", 2, day(2024, 1, 1), day(2025, 7, 1), 8, 2.0),
        ("E2", 1, day(2015, 2, 1), day(2025, 2, 1), 11, 4.1)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_names_are_all_pairs_within_two_slips(spark):
    chance = random.Random(8)
    names = ["".join(chance.choices("ab é", k=chance.randint(0, 7))) for _ in range(70)] + ["Nørd Co.", "x", ""]
    known = ["".join(chance.choices("ab é", k=chance.randint(0, 7))) for _ in range(70)] + ["Nord Co", "xyz", "x🙂", "y"]
    got = misspelled_names(spark.createDataFrame([(n,) for n in names + names[:3] + [None]], "company_name string"),
                           spark.createDataFrame([(n, 1) for n in known + known[:3]], "company_name string, distance int")).collect()
    expected = {(a, b, distance(a, b)) for a in set(names) - set(known) for b in set(known) if distance(a, b) in (1, 2)}
    assert len(got) == len(expected) and {tuple(row) for row in got} == expected
