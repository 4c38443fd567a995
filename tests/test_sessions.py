"""Crawl sessions and stalled claims from streams that are stopped and restarted. All rows are made up for the tests."""

import datetime as dt
import random

from emplens.sources.snapshots import SNAPSHOT_SCHEMA
from emplens.streaming import sessions as E
from emplens.streaming.status import UPDATE_SCHEMA

START = dt.datetime(2026, 3, 1)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def captures_of(chance, count=90):
    rows = []
    for page in range(count):
        failed = chance.random() < 0.2
        url = f"https://x.example/Reviews/A-Reviews-E{chance.randint(1, 3)}_P1.htm"
        rows.append((page, url, None if failed else "<p>", chance.choice(["r1", "r2", None]), at(chance.choice([None, *range(0, 900, 5)])),
                     "timeout" if failed and page % 2 else None, None))
    return rows


def deliver(spark, rows, schema, folder, start):
    """Three deliveries out of order, the last with repeats, with a restart after each."""
    chance = random.Random(1)
    chance.shuffle(rows)
    for part in (rows[::3], rows[1::3], rows[2::3] + rows[:20]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        start().awaitTermination()


def test_sessions_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rows = captures_of(random.Random(6))
    deliver(spark, list(rows), SNAPSHOT_SCHEMA, f"{tmp_path}/in", lambda: E.start_activity_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    expected = []
    for run in ("r1", "r2", None):
        seen = sorted((r[4], r[2] is None or r[5] is not None) for r in rows if r[3] == run and r[4])
        for time, failed in seen:
            if not expected or expected[-1][0] != run or time - expected[-1][2] >= dt.timedelta(minutes=10):
                expected.append([run, time, time, 0, 0])
            expected[-1][2:] = [time, expected[-1][3] + 1, expected[-1][4] + failed]
    got = [tuple(row) for row in E.read_crawl_sessions(spark, f"{tmp_path}/out").collect()]
    assert len(got) == len(expected) > 10 and set(got) == set(map(tuple, expected))


def test_late_captures_refute_stalled_claims(spark, tmp_path):
    chance = random.Random(7)
    captures = captures_of(chance, 25)
    updates = [(chance.choice("abcz"), chance.choice([0, 1, 1, 5]), at(5 * chance.randint(0, 190)), seq) for seq in range(60)]
    url = "https://x.example/Overview/Working-at-A-EI_IE{}.11,12.htm"
    codes = {"a": "E1", "b": "E2", "c": None}
    work = spark.createDataFrame([(i, code and url.format(code[1])) for i, code in codes.items()], "id string, url string")
    deliver(spark, list(captures), SNAPSHOT_SCHEMA, f"{tmp_path}/in", lambda: E.start_activity_stream(
        spark, f"{tmp_path}/in", f"{tmp_path}/cells", f"{tmp_path}/ckpt", "employer_code", E.PATIENCE_SECONDS))
    deliver(spark, list(updates), UPDATE_SCHEMA, f"{tmp_path}/log", lambda: E.start_claim_stream(
        spark, f"{tmp_path}/log", f"{tmp_path}/claims", f"{tmp_path}/ckpt2"))
    now, hour = max([r[4] for r in captures if r[4]] + [u[2] for u in updates]), dt.timedelta(hours=1)
    expected = {(seq, i, codes[i], ts) for i, status, ts, seq in updates if status == 1 and i in codes and ts + hour < now and not any(
        codes[i] and f"-{codes[i]}_" in r[1] and r[4] and ts <= r[4] <= ts + hour for r in captures)}
    got = [tuple(row) for row in E.read_stalled_claims(spark, f"{tmp_path}/claims", f"{tmp_path}/cells", work).collect()]
    assert len(got) == len(expected) and set(got) == expected and 3 < len(expected) < sum(u[1] == 1 for u in updates)
