"""Crawl status: page outcomes, section and company status, run summaries, work status.

Outcomes come from one page pass over every routed capture. Status is then pure
keyed aggregation: ``max_by``/``bool_or``/``count_if`` per (run, company, section),
which Spark combines map-side, so a company with a third of all pages does not
funnel its rows into one task. The mutable status document of a work queue becomes
an immutable update log plus a derived current-state table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emplens.functions import site
from emplens.operators.catalog import employer_key_columns
from emplens.operators.extract import parsed_any

CRAWLER = "crawler"
CORRECTED = "corrected"

OUTCOME_COLUMNS = ["page_id", "run_id", "url", "section", "phase", "employer_code", "fetched_at", "ok", "error_kind"]


def _salary_error(page: str) -> Column:
    """The salary page-loss rule, pointed at the all-sections struct."""
    rows = F.col(page + ".rows")
    missing_cell = F.exists(rows, lambda r: ~(r["has_title_cell"] & r["has_pay_cell"]))
    bad_detail = F.exists(rows, lambda r: r["detail"].isNotNull() & (F.size(F.split(r["detail"], r"\|", -1)) != 2))
    return missing_cell | bad_detail


def classify_page_outcomes(snapshots: DataFrame, reject_path: str | None = None) -> DataFrame:
    """One outcome per captured page and phase, with ``ok`` and an error kind.

    ``probe`` rows stand for the crawler's up-front reads (first review and interview
    pages, the benefits index); a first review page also gives a ``page`` row. The
    error kind is the fetch error if any; ``element_not_found`` when the page or its
    required element is missing; ``unexpected`` when crawler-mode extraction would lose
    the page; else NULL. Failed outcomes are written to ``reject_path`` when given.
    """
    return outcomes_from_parsed(parsed_any(snapshots, light=True), reject_path)


def outcomes_from_parsed(parsed: DataFrame, reject_path: str | None = None) -> DataFrame:
    """Outcomes of pages already parsed with the all-sections pass (see ``parsed_any``)."""
    section, page_no = F.col("section"), F.col("page_no")
    is_index = (section == "benefits") & ~F.col("url").contains(site.EMPLOYMENT_STATUS_PARAM)
    probe = ((section.isin("reviews", "interviews") & (page_no == 1)) | is_index)
    phases = (F.when((section == "reviews") & (page_no == 1), F.array(F.lit("probe"), F.lit("page")))
              .when(probe, F.array(F.lit("probe")))
              .otherwise(F.array(F.lit("page"))))
    rows = parsed.withColumn("phase", F.explode(phases))

    phase = F.col("phase")
    parse_error = F.coalesce(*[F.col(f"page.{s}.parse_error") for s in
                               ("reviews", "salaries", "interviews", "benefits", "diversity", "directory", "overview")])
    missing = (
        F.when((section == "reviews") & (phase == "probe"), ~F.col("page.reviews.footer_found"))
        .when((section == "interviews") & (phase == "probe"), ~F.col("page.interviews.footer_found"))
        .when((section == "reviews") & (phase == "page"), F.size("page.reviews.cards") == 0)
        .when(section == "directory", ~F.col("page.directory.explore_found"))
        .otherwise(F.lit(False))
    )
    lost = (
        F.when((section == "reviews") & (phase == "page"), F.col("page.reviews.page_verdict_error").isNotNull())
        .when(section == "salaries", _salary_error("page.salaries"))
        .when((section == "benefits") & (phase == "page"),
              F.col("page.benefits.rating_block_found") & ~F.col("page.benefits.rating_strong_found"))
        .when(section == "diversity", ~(F.col("page.diversity.dialog_found")
                                        & F.col("page.diversity.title").isNotNull()
                                        & F.col("page.diversity.overall_rating").isNotNull()))
        .otherwise(F.lit(False))
    )
    error_kind = (
        F.when(F.col("fetch_error").isNotNull(), F.col("fetch_error"))
        .when(F.col("page").isNull(), F.lit("element_not_found"))
        .when(parse_error.isNotNull(), F.lit("unexpected"))
        .when(F.coalesce(missing, F.lit(False)), F.lit("element_not_found"))
        .when(F.coalesce(lost, F.lit(False)), F.lit("unexpected"))
    )
    outcomes = rows.select(
        "page_id", "run_id", "url", "section", "phase", "employer_code", "fetched_at",
        error_kind.isNull().alias("ok"), error_kind.alias("error_kind"))
    if reject_path is not None:
        outcomes.filter(~F.col("ok")).write.mode("overwrite").parquet(reject_path)
    return outcomes


def failure_breakdown(outcomes: DataFrame) -> DataFrame:
    """Failed outcomes counted per run, section, phase and error kind."""
    return (outcomes.filter(~F.col("ok"))
            .groupBy("run_id", "section", "phase", "error_kind")
            .agg(F.count(F.lit(1)).alias("n")))


def _latest_page_ok() -> Column:
    """ok of the page-phase row with the latest (fetched_at, page_id); NULL without page rows."""
    is_page = F.col("phase") == "page"
    return F.max_by(F.when(is_page, F.col("ok")),
                    F.when(is_page, F.struct(F.col("fetched_at"), F.col("page_id"))))


def section_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per run, company and crawl section: ok and aborted flags with page and failure counts.

    ok follows the crawler: the latest page-phase capture succeeded, or there were none;
    diversity needs every dialog to succeed. aborted: a probe exists and failed.
    """
    scoped = outcomes.filter(F.col("section").isin(*site.CRAWL_SECTIONS))
    is_page = F.col("phase") == "page"
    grouped = scoped.groupBy("run_id", "employer_code", "section").agg(
        F.count_if(is_page).alias("pages"),
        F.count_if(is_page & ~F.col("ok")).alias("failed"),
        F.coalesce(F.bool_or((F.col("phase") == "probe") & ~F.col("ok")), F.lit(False)).alias("aborted"),
        _latest_page_ok().alias("_last_ok"),
    )
    ok = (F.when(F.col("section") == "diversity", F.col("failed") == 0)
          .otherwise(F.coalesce(F.col("_last_ok"), F.col("pages") == 0)))
    return grouped.select("run_id", "employer_code", "section", ok.alias("ok"), "aborted", "pages", "failed")


def _done_code(section: Column) -> Column:
    code = F.lit(None).cast("int")
    for name, value in site.SECTION_DONE_CODE.items():
        code = F.when(section == name, F.lit(value)).otherwise(code)
    return code


def company_status(sections: DataFrame) -> DataFrame:
    """-1 if any section aborted; else the highest finished-section code; else 999."""
    grouped = sections.groupBy("run_id", "employer_code").agg(
        F.bool_or("aborted").alias("_aborted"),
        F.max(F.when(F.col("ok"), _done_code(F.col("section")))).alias("_best"))
    status = (F.when(F.col("_aborted"), F.lit(site.STATUS_ABORTED))
              .otherwise(F.coalesce(F.col("_best"), F.lit(site.STATUS_STARTED))))
    return grouped.select("run_id", "employer_code", status.cast("int").alias("status"))


def company_status_corrected(outcomes: DataFrame) -> DataFrame:
    """A status that means complete: every page of a section must succeed, and status
    stops at the last good section before the first failed one (-1 if a probe failed)."""
    order = {name: i for i, name in enumerate(("reviews", "salaries", "interviews", "benefits"))}
    rank = F.lit(None).cast("int")
    for name, i in order.items():
        rank = F.when(F.col("section") == name, F.lit(i)).otherwise(rank)
    scoped = outcomes.filter(F.col("section").isin(*site.CRAWL_SECTIONS)).withColumn("_rank", rank)
    bad_page = (F.col("phase") == "page") & ~F.col("ok") & F.col("_rank").isNotNull()
    grouped = scoped.groupBy("run_id", "employer_code").agg(
        F.coalesce(F.bool_or((F.col("phase") == "probe") & ~F.col("ok")), F.lit(False)).alias("_probe_failed"),
        F.min(F.when(bad_page, F.col("_rank"))).alias("_first_bad"))
    codes = [site.SECTION_DONE_CODE[n] for n in order]
    before_bad = F.lit(None).cast("int")
    for i in range(1, len(codes)):
        before_bad = F.when(F.col("_first_bad") == i, F.lit(codes[i - 1])).otherwise(before_bad)
    status = (F.when(F.col("_probe_failed"), F.lit(site.STATUS_ABORTED))
              .when(F.col("_first_bad").isNull(), F.lit(codes[-1]))
              .when(F.col("_first_bad") == 0, F.lit(site.STATUS_STARTED))
              .otherwise(before_bad))
    return grouped.select("run_id", "employer_code", status.cast("int").alias("status"))


CRAWL_PROGRESS_SECTIONS = ("reviews", "salaries", "interviews", "benefits")


def section_progress(outcomes: DataFrame) -> DataFrame:
    """Per (run, company, section): page and probe counts, whether a probe failed, whether
    the latest page capture succeeded, and the last capture time.

    Only keyed aggregates that merge partial results, so the same step runs on a
    stream of outcomes (its state is one row per run, company and section).
    """
    scoped = outcomes.filter(F.col("employer_code").isNotNull())
    is_page, is_probe = F.col("phase") == "page", F.col("phase") == "probe"
    return scoped.groupBy("run_id", "employer_code", "section").agg(
        F.count_if(is_page).alias("pages"),
        F.count_if(is_probe).alias("probes"),
        F.coalesce(F.bool_or(is_probe & ~F.col("ok")), F.lit(False)).alias("probe_failed"),
        _latest_page_ok().alias("last_ok"),
        F.max("fetched_at").alias("last_at"),
    )


def company_progress(sections: DataFrame) -> DataFrame:
    """Per (run, company): the crawler's status from its section progress rows.

    A section is aborted when its probe failed, or when it has pages but no probe
    capture; ok when its latest page capture succeeded or it has none. A section without
    any capture is ok, as every section starts out so. Other sections only show that the
    company was part of the run.
    """
    crawled = F.col("section").isin(*CRAWL_PROGRESS_SECTIONS)
    has_probe_phase = F.col("section").isin("reviews", "interviews", "benefits")
    aborted = F.col("probe_failed") | (has_probe_phase & (F.col("probes") == 0) & (F.col("pages") > 0))
    failed = ~F.coalesce(F.col("last_ok"), F.col("pages") == 0)
    grouped = sections.groupBy("run_id", "employer_code").agg(
        F.bool_or(crawled & aborted).alias("_aborted"),
        *[F.bool_or((F.col("section") == name) & failed).alias(f"_{name}_failed") for name in CRAWL_PROGRESS_SECTIONS],
        F.max("last_at").alias("last_at"))
    done = F.greatest(*[F.when(~F.col(f"_{name}_failed"), F.lit(site.SECTION_DONE_CODE[name])) for name in CRAWL_PROGRESS_SECTIONS])
    status = (F.when(F.col("_aborted"), F.lit(site.STATUS_ABORTED))
              .otherwise(F.coalesce(done, F.lit(site.STATUS_STARTED))))
    return grouped.select("run_id", "employer_code", status.cast("int").alias("status"), "last_at")


def crawl_progress(outcomes: DataFrame) -> DataFrame:
    """Per (run, company): the crawler's own status rules over its four sections.

    Diversity is not part of a crawl.
    """
    return company_progress(section_progress(outcomes))


def run_summary(snapshots: DataFrame) -> DataFrame:
    """Per crawl run: distinct pages, failed pages, first and last capture, elapsed seconds.

    Only key, time and a failure flag cross the shuffle; page bodies are reduced to a
    null check at the scan. Redelivered copies are identical rows, so ``distinct()``
    drops them with a hash aggregate that combines map-side.
    """
    flags = snapshots.select(
        "page_id", "run_id", "fetched_at",
        (F.col("fetch_error").isNotNull() | F.col("html").isNull()).alias("failed"),
    ).distinct()
    return summarize_runs(flags)


def summarize_runs(flags: DataFrame) -> DataFrame:
    """Per run: pages, failed pages, first and last capture, elapsed seconds."""
    grouped = flags.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("failed").alias("failed"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"))
    return grouped.withColumn("elapsed_seconds", elapsed_seconds(F.col("first_at"), F.col("last_at")))


def elapsed_seconds(first: Column, last: Column) -> Column:
    """Whole seconds from ``first`` to ``last``, read as wall-clock times.

    Capture times carry no zone, so the difference is taken without converting them
    to the session's zone (which would add or drop an hour across a daylight-saving
    change).
    """
    micros = F.timestamp_diff("MICROSECOND", first, last)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


# ---------------------------------------------------------------------------------
# Work-status store
# ---------------------------------------------------------------------------------


def select_pending(work_status: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` pending companies in id order; fewer or none is a valid result."""
    return work_status.filter(F.col("status") == site.STATUS_PENDING).orderBy("id").limit(n)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per id, the update with the greatest ts, ties by greatest seq (order of arrival ignored)."""
    best = F.max(F.struct(F.col("ts"), F.col("seq"), F.col("status")))
    return updates.groupBy("id").agg(best.alias("_b")).select(
        "id", F.col("_b.status").alias("status"), F.col("_b.ts").alias("ts"), F.col("_b.seq").alias("seq"))


def apply_status_updates(work_status: DataFrame, updates: DataFrame) -> DataFrame:
    """Current work status: the last update per id wins; unknown ids are not inserted.

    Idempotent: applying the same updates again gives the same table.
    """
    latest = latest_updates(updates).select("id", F.col("status").alias("_new"))
    joined = work_status.join(latest, "id", "left")
    return joined.select("id", "name", "url", F.coalesce(F.col("_new"), F.col("status")).cast("int").alias("status"))


def with_change_time(rows: DataFrame, changed_at: Column | None = None) -> DataFrame:
    """Add when a status changed: ``ts``, by default now, and ``seq``, which tells rows of one time apart."""
    if changed_at is None:
        # The status log keeps UTC wall-clock times without a zone.
        zone = rows.sparkSession.conf.get("spark.sql.session.timeZone")
        changed_at = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.localtimestamp())
    return rows.withColumns({"ts": changed_at.cast("timestamp_ntz"), "seq": F.monotonically_increasing_id()})


def claim_updates(selected: DataFrame, claimed_at: Column | None = None) -> DataFrame:
    """Status-log rows that mark selected companies as claimed."""
    return with_change_time(selected.select("id", F.lit(site.STATUS_CLAIMED).cast("int").alias("status")), claimed_at)


def update_work_status_from_progress(work_status: DataFrame, progress: DataFrame) -> DataFrame:
    """Set each company to the status of its latest run; other rows keep theirs.

    The employer code is read from the stored overview URL; rows without one keep their status.
    """
    latest = progress.groupBy("employer_code").agg(
        F.max_by("status", F.struct(F.col("last_at"), F.col("run_id"))).alias("_new"))
    found, _, code = employer_key_columns(F.col("url"))
    keyed = work_status.withColumn("employer_code", code)
    joined = keyed.join(latest, "employer_code", "left")
    return joined.select("id", "name", "url", F.coalesce(F.col("_new"), F.col("status")).cast("int").alias("status"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for testing the jobs above
# ---------------------------------------------------------------------------------
RUN_SUMMARY_SQL = r"""
WITH d AS (
  SELECT DISTINCT page_id, run_id, fetched_at, (fetch_error IS NOT NULL OR html IS NULL) AS failed
  FROM snapshots)
SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE failed) AS failed,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) // 1000000 AS elapsed_seconds
FROM d GROUP BY run_id
"""

LATEST_STATUS_UPDATES_SQL = r"""
SELECT id, status, ts, seq FROM status_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
"""

CURRENT_WORK_STATUS_SQL = r"""
WITH u AS (
  SELECT id, status FROM status_updates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1)
SELECT w.id, w.name, w.url, coalesce(u.status, w.status) AS status
FROM work_status w LEFT JOIN u ON w.id = u.id
"""

PENDING_COMPANIES_SQL = r"""
SELECT id, name, url, status FROM work_status WHERE status = 0 ORDER BY id LIMIT 100
"""
