"""Sinks, upserts and streams: write, read back and compare; restart streams mid-way.

Companies, captures and status updates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from emplens.operators import extract as X
from emplens.operators import status as S
from emplens.operators.routing import route_pages
from emplens.sources import files as FS
from emplens.sources.snapshots import load_page_snapshots, read_snapshots
from emplens.streaming import captures as SC
from emplens.streaming import progress as SP
from emplens.streaming import status as SS
from emplens.streaming.change_log import ChangeLog

from . import pages as P

CATALOG = StructType([StructField(n, StringType(), True) for n in ("company_name", "url", "company_info")])


def test_catalog_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    rows = [
        ("Acme, Inc.", "https://x.example/a", 'He said "hi"; then left'),
        ("  Padded  ", "", "line one\nline two"),
        ("Acme, Inc.", "https://x.example/a", 'He said "hi"; then left'),
        ("Ünïcode 株式会社", None, "Revenue: $1 to $5 million (USD)"),
    ]
    df = spark.createDataFrame(rows, CATALOG)
    FS.write_catalog_csv(df, str(tmp_path / "csv"), shards=2)
    back = sorted((tuple(r) for r in FS.read_catalog(spark, str(tmp_path / "csv")).collect()), key=repr)
    expected = sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)
    assert back == expected
    for part in glob.glob(str(tmp_path / "csv" / "*.csv")):
        with open(part, encoding="utf-8") as fh:
            text = fh.read()
        if text:
            assert text.startswith("Company Name,URL,Company Info\n")
            assert text.count("Company Name,URL,Company Info") == 1


def test_entity_csv_per_slug_with_headers(spark, tmp_path):
    html = P.salary_page([P.salary_row(title='Lead "Ops", EMEA', detail="$1 | $2"), P.salary_row(title="Dev")])
    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": P.salaries_url(slug="Acme"), "html": html},
        {"page_id": 2, "url": P.salaries_url(slug="Bolt", code="E2"), "html": html},
    ])
    rows = X.extract_company_salaries(snaps)
    FS.write_entity_csv(rows, "salaries", str(tmp_path))
    FS.write_entity_csv(rows, "salaries", str(tmp_path))
    back = FS.read_entity_csv(spark, "salaries", str(tmp_path))
    counts = {r["slug"]: r["count"] for r in back.groupBy("slug").count().collect()}
    assert counts == {"Acme": 4, "Bolt": 4}
    titles = sorted(r["Job Title"] for r in back.filter("slug = 'Acme'").collect())
    assert titles == ['Dev', 'Dev', 'Lead "Ops", EMEA', 'Lead "Ops", EMEA']
    for part in glob.glob(str(tmp_path / "salaries" / "slug=*" / "*.csv")):
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        if lines:
            assert lines[0] == "Job Title,Total Pay,Base,Additional"
            assert sum(1 for line in lines if line == lines[0]) == 1


def _review_rows(spark):
    old = P.review_page([P.card(title="old 0", icons=[P.APPROVE]), P.card(title="old 1", icons=[P.APPROVE])])
    new = P.review_page([P.card(title="new 0", icons=[P.APPROVE])])
    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": P.reviews_url(), "html": old},
        {"page_id": 2, "url": P.reviews_url(host="https://jobreviews.example"), "html": new},
        {"page_id": 3, "url": P.reviews_url(page=2), "html": old, "fetched_at": None},
    ])
    return X.review_rows(X.review_pages(snaps))


def test_gathered_change_log_reads_the_same(spark, tmp_path):
    log, plain = ChangeLog(str(tmp_path / "log"), ("k",)), {}
    for batch_id in range(7):
        changed = [(k, 10 * batch_id + k) for k in range(batch_id % 3, 5, 2)] + [(None, batch_id)]
        log.write(spark.createDataFrame(changed, "k long, v long").coalesce(1), batch_id)
        plain |= {k: (v, batch_id) for k, v in changed}
        if batch_id in (2, 4):
            log.gather(spark, batch_id - 1)
        assert {r["k"]: (r["v"], r["batch_id"]) for r in log.read(spark).collect()} == plain
    # Batches that were gathered are not read again.
    assert not any(f"batch_id={n}/" in f for n in range(4) for f in log.read(spark).inputFiles())


def _deliver(spark, rows, folder):
    P.snapshots(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_review_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    page = P.review_page([P.card(icons=[P.APPROVE]), P.card(icons=[P.DISAPPROVE])])
    wave1 = [{"page_id": i, "url": P.reviews_url(page=i), "html": page} for i in (1, 2)]
    wave2 = [{"page_id": 3, "url": P.reviews_url(page=3), "html": page,
              "fetched_at": P.T0 - dt.timedelta(days=3)}] + wave1[:1]
    _deliver(spark, wave1, landing)
    SC.start_review_stream(spark, landing, out, ckpt).awaitTermination()
    _deliver(spark, wave2, landing)
    SC.start_review_stream(spark, landing, out, ckpt).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = X.extract_company_reviews(P.snapshots(spark, wave1 + wave2)).select(*SC.STREAM_REVIEW_COLUMNS)
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert len(streamed) == 6


def test_status_stream_late_update_never_wins(spark, tmp_path):
    schema = "id string, status int, ts timestamp_ntz, seq bigint"
    t = P.T0
    early = [("a", 1001, t, 2), ("b", 1, t, 1)]
    late = [("a", 999, t - dt.timedelta(hours=1), 9), ("a", 1002, t, 3), ("b", 1, t, 1), ("z", -1, t, 4)]
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    spark.createDataFrame(early, schema).coalesce(1).write.mode("append").parquet(landing)
    SS.start_status_stream(spark, landing, sink, ckpt).awaitTermination()
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(landing)
    SS.start_status_stream(spark, landing, sink, ckpt).awaitTermination()
    got = sorted((r["id"], r["status"], r["seq"]) for r in SS.read_current_status(spark, sink).collect())
    assert got == [("a", 1002, 3), ("b", 1, 1), ("z", -1, 4)]
    batch = sorted((r["id"], r["status"], r["seq"]) for r in
                   S.latest_updates(spark.createDataFrame(early + late, schema)).collect())
    assert got == batch


def test_snapshots_from_json_lines_fill_absent_columns(spark, tmp_path):
    lines = [
        '{"page_id": 1, "url": "https://www.jobreviews.example/a", "html": "<p>a</p>"}',
        '{"page_id": 1, "url": "https://www.jobreviews.example/a", "html": "<p>a</p>"}',
        '{"page_id": 2, "url": "ftp://elsewhere/b", "html": "<p>b</p>", "run_id": "r1"}',
        '{"page_id": 3, "url": "https://www.jobreviews.example/c", "fetch_error": "timeout"}',
        '{"page_id": 4, "url": "https://www.jobreviews.example/d"}',
    ]
    path = tmp_path / "snaps.jsonl"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    snaps = read_snapshots(spark, str(path), fmt="json")
    assert snaps.columns == ["page_id", "url", "html", "run_id", "fetched_at", "fetch_error", "query_name"]
    loaded = sorted((r["page_id"], r["html"], r["fetch_error"]) for r in
                    load_page_snapshots(snaps, quarantine_path=str(tmp_path / "bad")).collect())
    assert loaded == [(1, "<p>a</p>", None), (3, None, "timeout")]
    bad = sorted((r["page_id"], r["problem"]) for r in spark.read.parquet(str(tmp_path / "bad")).collect())
    assert bad == [(2, "not_absolute_http_url"), (4, "no_html_and_no_error")]


def test_entities_as_parquet_per_slug(spark, tmp_path):
    html = P.salary_page([P.salary_row(), P.salary_row(title="Dev")])
    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": P.salaries_url(slug="Acme"), "html": html},
        {"page_id": 2, "url": P.salaries_url(slug="Bolt", code="E2"), "html": html},
    ])
    rows = X.extract_company_salaries(snaps)
    path = FS.write_entities(rows, "salaries", str(tmp_path), fmt="parquet")
    back = spark.read.parquet(path)
    assert sorted(back.columns) == sorted(rows.columns)
    assert sorted(tuple(r) for r in back.select(*rows.columns).collect()) == sorted(tuple(r) for r in rows.collect())


def test_route_pages_keeps_requested_sections(spark):
    snaps = P.snapshots(spark, [
        {"page_id": 1, "url": P.reviews_url(), "html": "x"}, {"page_id": 2, "url": P.diversity_url(), "html": "x"},
        {"page_id": 3, "url": P.HOST + "/elsewhere", "html": "x"}, {"page_id": 1, "url": P.reviews_url(), "html": "x"},
    ])
    assert sorted(r["page_id"] for r in route_pages(snaps).collect()) == [1, 2, 3]
    assert [r["section"] for r in route_pages(snaps, sections=["reviews", "salaries"]).collect()] == ["reviews"]


def test_company_progress_stream_restarts_and_counts_late_pages(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    card = P.card(icons=[P.APPROVE])
    first = [{"page_id": 1, "url": P.reviews_url(page=1), "html": P.review_page([card]), "run_id": "r1"},
             {"page_id": 2, "url": P.interviews_url(page=1), "html": P.interview_page(""), "run_id": "r1"}]
    # A late capture of review page 2 (older time) that failed, and a redelivery of page 1.
    late = [{"page_id": 3, "url": P.reviews_url(page=2), "html": None, "fetch_error": "timeout", "run_id": "r1",
             "fetched_at": P.T0 - dt.timedelta(days=2)},
            {"page_id": 4, "url": P.salaries_url(page=1), "html": P.salary_page([P.salary_row()]), "run_id": "r1"}] + first[:1]
    _deliver(spark, first, landing)
    SP.start_progress_stream(spark, landing, sink, ckpt).awaitTermination()
    _deliver(spark, late, landing)
    SP.start_progress_stream(spark, landing, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in SP.read_company_progress(spark, sink).collect())
    batch = S.crawl_progress(S.classify_page_outcomes(P.snapshots(spark, first + late)))
    assert got == sorted(tuple(r) for r in batch.select("run_id", "employer_code", "status").collect())
    # No benefits page was captured, so that section counts as done.
    assert got == [("r1", "E100", 1004)]


def test_entity_stream_tables_equal_batch_after_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [
        {"page_id": 1, "url": P.salaries_url(page=1), "html": P.salary_page([P.salary_row(), P.salary_row(title="Dev")])},
        {"page_id": 2, "url": P.interviews_url(page=1), "html": P.interview_page(
            '<div class="row"><h2 data-test="t">T</h2><strong>Interview</strong><p>P</p></div>')},
        {"page_id": 3, "url": P.reviews_url(page=1), "html": P.review_page([P.card(icons=[P.APPROVE])])},
    ]
    second = [
        {"page_id": 4, "url": P.benefits_url(status="FULL_TIME"), "html": P.benefits_page(),
         "fetched_at": P.T0 - dt.timedelta(days=4)},
        {"page_id": 5, "url": P.salaries_url(page=2), "html": None, "fetch_error": "timeout"},
    ] + first[:1]
    _deliver(spark, first, landing)
    SC.start_entity_tables_stream(spark, landing, out, ckpt).awaitTermination()
    _deliver(spark, second, landing)
    SC.start_entity_tables_stream(spark, landing, out, ckpt).awaitTermination()
    batch = P.snapshots(spark, first + second)
    for entity, job in (("salaries", X.extract_company_salaries), ("interviews", X.extract_company_interviews),
                        ("benefits", X.extract_company_benefits)):
        streamed = sorted(tuple(r) for r in SC.read_entity_table(spark, out, entity).collect())
        assert streamed == sorted(tuple(r) for r in job(batch).collect()), entity
        assert streamed, entity


def test_an_export_that_differs_from_its_rows_is_rejected(spark, tmp_path, monkeypatch):
    from emplens.sources import files

    rows = spark.createDataFrame([(1, 0, "acme", "Chef", "$1K", "a\tb", None), (2, 0, "acme", "Cook", "", "x\n\"y\"", " z ")],
                                 "page_id long, pos int, slug string, job_title string, total_pay string, base string, additional string")
    target = f"{tmp_path}/out"
    assert [tuple(r) for r in files.export_entity_csv(rows, "salaries", target).collect()] == [("acme", 2)]
    assert [tuple(r) for r in files.export_entity_csv(rows, "salaries", target).collect()] == [("acme", 4)]
    write = files.write_entity_csv
    # Deliberately damages a value on its way to the files.
    monkeypatch.setattr(files, "write_entity_csv", lambda df, *a: write(df.replace("Cook", "Book"), *a))
    with pytest.raises(RuntimeError, match="acme"):
        files.export_entity_csv(rows, "salaries", target)
