"""Runnable jobs over a folder of tables.

Every function here takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns the job's result as a DataFrame. Jobs whose purpose
includes writing (sinks, upserts, reject and quarantine tables) take a ``target`` folder,
under which their outputs have fixed names, so that runs append to, overwrite or merge into
the same tables. Without one they write under a fresh folder in the session's shared
checkpoint location. They return what they wrote, read back. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.functions import site
from emplens.operators import analytics as A
from emplens.operators import catalog as C
from emplens.operators import extract as X
from emplens.operators import inventory as I
from emplens.operators import status as S
from emplens.operators.routing import route_columns
from emplens.operators.routing import route_pages as _route_pages
from emplens.operators import history as H
from emplens.plans import merge as M
from emplens.plans import work_queue as Q
from emplens.plans.standing import load_crawl_runs, process_pending_companies, processed_records, seed_work_queue
from emplens.plans.studies import (
    company_review_language, edited_reviews, match_misspelled_names, overlapping_runs, pages_shared_by_runs, rating_change_points,
    runs_to_completion, status_at_capture)
from emplens.session import new_work_dir, read_table, staged
from emplens.sources import files as FS
from emplens.sources.snapshots import load_page_snapshots as _load_page_snapshots
from emplens.sources.snapshots import read_snapshots


def snapshots_of(spark: SparkSession, root: str) -> DataFrame:
    """The captured pages of ``root`` with the declared schema."""
    return read_snapshots(spark, f"{root.rstrip('/')}/snapshots.parquet")


def _folder(spark: SparkSession, target: str | None, purpose: str) -> str:
    """The caller's folder, or a fresh one."""
    return target.rstrip("/") if target else new_work_dir(spark, purpose)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------------------------
# Sources and routing
# ---------------------------------------------------------------------------------


def load_page_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Captured pages with the declared schema, one per page_id; malformed rows quarantined."""
    quarantine = _folder(spark, target, "quarantine")
    return _load_page_snapshots(snapshots_of(spark, root), quarantine_path=quarantine)


def route_pages(spark: SparkSession, root: str) -> DataFrame:
    """Section, slug, employer code and page number of every capture, read from its URL."""
    return _route_pages(snapshots_of(spark, root))


def read_catalog_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the catalog as quoted CSV shards with headers, then read them back by position."""
    folder = _folder(spark, target, "catalog-csv")
    FS.write_catalog_csv(_table(spark, root, "catalog"), folder)
    return FS.read_catalog(spark, folder)


def write_catalog_output(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the catalog output with the rows whose URL is non-empty; return what was written."""
    return FS.write_catalog_output(_table(spark, root, "catalog"), _folder(spark, target, "catalog-out"))


# ---------------------------------------------------------------------------------
# Extraction
# ---------------------------------------------------------------------------------


def extract_company_reviews(spark: SparkSession, root: str, target: str | None = None,
                            companies: DataFrame | None = None) -> DataFrame:
    """Flagship: review records of every captured review page, appended to the reviews table.

    Every page's outcomes are recorded alongside, failed ones also as rejects. ``companies``
    (column ``employer_code``) limits the job to the pages of these companies.
    """
    return _records_and_outcomes(spark, root, "reviews", target, companies,
                                 lambda pages: X.review_rows(pages).select(*X.REVIEW_COLUMNS))


def _records_and_outcomes(spark: SparkSession, root: str, section: str, target: str | None,
                          companies: DataFrame | None, to_rows) -> DataFrame:
    """Parse one section's captures once; append its records, its outcomes and the failed ones among them."""
    parsed = X.parsed_any(of_companies(snapshots_of(spark, root), companies), sections=[section], materialize=True)
    out = _folder(spark, target, section)
    to_rows(X.section_view(parsed, section)).write.mode("append").parquet(f"{out}/{section}")
    outcomes = staged(S.outcomes_from_parsed(parsed), "outcomes")
    outcomes.write.mode("append").parquet(f"{out}/{section}_outcomes")
    outcomes.filter(~F.col("ok")).write.mode("append").parquet(f"{out}/{section}_rejects")
    return spark.read.parquet(f"{out}/{section}")


def of_companies(snapshots: DataFrame, companies: DataFrame | None) -> DataFrame:
    """The captures of ``companies`` (column ``employer_code``), chosen before any page is parsed; all without."""
    if companies is None:
        return snapshots
    codes = companies.select(F.col("employer_code").alias("_code")).distinct()
    return snapshots.join(codes, route_columns(F.col("url"))["employer_code"] == F.col("_code"), "left_semi")


def extract_company_reviews_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Review rows with per-card verdicts, tolerant sub-ratings and no page lost for icon reasons."""
    return X.extract_company_reviews_corrected(snapshots_of(spark, root))


def extract_review_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per review card with its eight text fields."""
    return X.extract_review_cards(snapshots_of(spark, root))


def classify_review_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each card's own Recommend, CEO Approval and Business Outlook icons, first matching test per icon."""
    return X.classify_review_verdicts(snapshots_of(spark, root))


def extract_review_subratings(spark: SparkSession, root: str) -> DataFrame:
    """Per review page, every value of the six sub-rating keys in its state, in text order."""
    return X.extract_review_subratings(snapshots_of(spark, root))


def extract_app_state(spark: SparkSession, root: str) -> DataFrame:
    """Per review page, the script that holds the application state (empty when there is none)."""
    return X.extract_app_state(snapshots_of(spark, root))


def extract_overall_ratings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Company metrics of each first review page, appended to the overall ratings table."""
    out = _folder(spark, target, "overall")
    X.extract_overall_ratings(snapshots_of(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def extract_company_salaries(spark: SparkSession, root: str, target: str | None = None,
                             companies: DataFrame | None = None) -> DataFrame:
    """Salary rows appended to the salaries table, with page outcomes and rejects; see ``extract_company_reviews``."""
    return _records_and_outcomes(spark, root, "salaries", target, companies,
                                 lambda pages: X.salary_rows(pages).select(*X.SALARY_COLUMNS))


def extract_company_salaries_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Salary rows with damaged cells as NULL instead of a lost page, pay parts trimmed."""
    return X.extract_company_salaries_corrected(snapshots_of(spark, root))


def extract_company_interviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Interview rows as the crawler read them, appended to the interviews table."""
    out = _folder(spark, target, "interviews")
    X.extract_company_interviews(snapshots_of(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def extract_company_interviews_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Interview rows from outermost rows only, every search kept inside its row."""
    return X.extract_company_interviews_corrected(snapshots_of(spark, root))


def extract_company_benefits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One benefits row per page filtered by employment status, appended to the benefits table."""
    out = _folder(spark, target, "benefits")
    X.extract_company_benefits(snapshots_of(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def benefit_filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Country labels and employment-status values listed on each benefits index page."""
    return X.benefit_filter_options(snapshots_of(spark, root))


def extract_company_diversity(spark: SparkSession, root: str) -> DataFrame:
    """One row per captured diversity dialog: title, rating, percentages and category ratings."""
    return X.extract_company_diversity(snapshots_of(spark, root))


def extract_directory_links(spark: SparkSession, root: str) -> DataFrame:
    """Every company link on each directory page that shows the listing, made absolute."""
    return X.extract_directory_links(snapshots_of(spark, root))


def collect_directory_links(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Company links of every directory page, written as the link list with status Unscraped."""
    links = X.extract_directory_links(snapshots_of(spark, root))
    return FS.write_company_links(links, _folder(spark, target, "links")).select("page_id", "pos", "url", "status")


def extract_company_overviews(spark: SparkSession, root: str) -> DataFrame:
    """Per overview lookup: the searched name, final URL and employer detail lines."""
    return X.extract_company_overviews(snapshots_of(spark, root))


def review_text_rendering(spark: SparkSession, root: str) -> DataFrame:
    """Review card text as a browser displays it: CSS white space collapsed, ``br`` and
    block elements break lines, paragraphs set off by a blank line, hidden elements
    dropped. Page styles are not captured, so elements keep their default display."""
    pages = X.parsed_pages(snapshots_of(spark, root), "reviews", pass_name="review_render")
    pages = pages.filter(F.col("page.parse_error").isNull())
    return pages.select("page_id", "employer_code", F.posexplode("page.cards").alias("pos", "card")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "employer_code",
        *[F.col("card." + f).alias(f) for f in
          ("rating", "title", "date", "employee", "employee_details", "location", "pro", "con")])


def export_entities_per_company(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append every entity table as CSV split per company slug, read back and count per slug.

    All captured pages are parsed in one pass and stored once; each entity's crawler-mode
    rows come from that, so the page bodies are read once however many entities are
    exported. The written files are read back and compared with the rows.
    """
    _, entities = _entities_from_one_pass(spark, root)
    out = _folder(spark, target, "export")
    counts = []
    for name, rows in entities.items():
        counts.append(FS.export_entity_csv(rows.select(*ENTITY_COLUMNS[name]), name, out).withColumn("entity", F.lit(name)))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result.select("entity", "slug", "records")


ENTITY_COLUMNS = {
    "reviews": X.REVIEW_COLUMNS,
    "salaries": X.SALARY_COLUMNS,
    "interviews": X.INTERVIEW_COLUMNS,
    "benefits": X.BENEFIT_COLUMNS,
    "diversity": X.DIVERSITY_OUTPUT,
}


def _entities_from_one_pass(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The checkpointed parse of all captures, and every entity's crawler-mode rows from it."""
    parsed = X.parsed_any(snapshots_of(spark, root), materialize=True)
    return parsed, {
        "reviews": X.review_rows(X.section_view(parsed, "reviews")),
        "salaries": X.salary_rows(X.section_view(parsed, "salaries")),
        "interviews": X.interview_rows(X.section_view(parsed, "interviews")),
        "benefits": X.benefit_rows(X.section_view(parsed, "benefits").withColumn(
            "employment_status", X.employment_status_of(F.col("url")))),
        "diversity": X.diversity_rows(X.section_view(parsed, "diversity")),
    }


# ---------------------------------------------------------------------------------
# Catalog
# ---------------------------------------------------------------------------------


def normalize_constituents(spark: SparkSession, root: str) -> DataFrame:
    """Index labels split into company name and ticker, with unsplittable labels flagged."""
    return C.normalize_constituents(_table(spark, root, "constituents"))


def extract_employer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose URL carries a slug and employer code, with both added."""
    return C.extract_employer_keys(_table(spark, root, "catalog"))


def type_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog profile text unpacked into typed columns."""
    return C.type_company_profiles(_table(spark, root, "catalog"))


def profile_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog companies per headquarters country."""
    return C.profile_country_counts(_table(spark, root, "catalog"))


def apply_catalog_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with hand-corrected URLs applied and marked as manually fixed."""
    return C.apply_catalog_overrides(_table(spark, root, "catalog"), _table(spark, root, "overrides"))


def catalog_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Employer codes that appear on more than one catalog row, as duplicates or conflicts."""
    return C.catalog_collisions(_table(spark, root, "catalog"))


def catalog_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Catalog names grouped into clusters that share employer codes, transitively."""
    return C.catalog_name_clusters(_table(spark, root, "catalog"))


def shard_catalog(spark: SparkSession, root: str, shards: int = 6, target: str | None = None) -> DataFrame:
    """Shard the catalog and write one folder per shard; return the written rows."""
    out = _folder(spark, target, "shards")
    C.shard_catalog(_table(spark, root, "catalog"), shards).write.mode("overwrite").partitionBy("shard").parquet(out)
    return spark.read.parquet(out).select("company_name", "url", "company_info", F.col("shard").cast("int"))


def section_start_urls(spark: SparkSession, root: str) -> DataFrame:
    """The first URL of each crawl section for every catalog company."""
    return C.section_start_urls(_table(spark, root, "catalog"))


def attach_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Review rows with the name of every catalog company sharing their employer code."""
    reviews = X.extract_company_reviews(snapshots_of(spark, root))
    joined = C.attach_company(reviews, _table(spark, root, "catalog"))
    return joined.select("page_id", "pos", "employer_code", "company_name", "rating", "title")


def _names_and_lookups(spark: SparkSession, root: str):
    names = C.clean_names(_table(spark, root, "constituents"))
    lookups = X.extract_company_overviews(snapshots_of(spark, root))
    return names, lookups


def resolve_companies(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Each of the first ``limit`` clean index names with its earliest successful lookup."""
    names, lookups = _names_and_lookups(spark, root)
    return C.resolve_companies(names, lookups, limit)


def unresolved_companies(spark: SparkSession, root: str) -> DataFrame:
    """The retry list; the parsed lookups feed both the resolution and the attempt counts."""
    names, lookups = _names_and_lookups(spark, root)
    return C.unresolved_companies(names, staged(lookups, "lookups"))


def build_company_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Resolve index names to lookups, overwrite the catalog output and write the retry list."""
    names, lookups = _names_and_lookups(spark, root)
    lookups = staged(lookups, "lookups")
    resolved = C.resolve_companies(names, lookups).select("seq", "company_name", "url", "company_info")
    out = _folder(spark, target, "build-catalog")
    resolved.write.mode("overwrite").parquet(f"{out}/resolved")
    written = spark.read.parquet(f"{out}/resolved")
    FS.write_catalog_output(written, f"{out}/catalog")
    C.unresolved_companies(names, lookups).write.mode("overwrite").parquet(f"{out}/retry")
    return written


def match_lookups_to_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Whether each overview lookup landed on the searched company or on another suggestion."""
    names, lookups = _names_and_lookups(spark, root)
    return C.lookup_match_scores(lookups, names)


# ---------------------------------------------------------------------------------
# Page inventory
# ---------------------------------------------------------------------------------


def review_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total review count of each captured first review page, read from its footer."""
    return I.review_totals(snapshots_of(spark, root))


def salary_totals(spark: SparkSession, root: str) -> DataFrame:
    """Salary row count of each captured first salary page, read as the crawler did."""
    return I.salary_totals(snapshots_of(spark, root))


def interview_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total interview count of each captured first interview page, read from its footer."""
    return I.interview_totals(snapshots_of(spark, root))


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pages per section from the totals, rounded half to even as the crawler did."""
    return I.page_counts(snapshots_of(spark, root))


def page_counts_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Pages per section from the totals, rounded up so the last page is never dropped."""
    return I.page_counts(snapshots_of(spark, root), I.CORRECTED)


def expand_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """One URL per expected page of each counted section."""
    return I.expand_page_urls(snapshots_of(spark, root))


def missing_directory_pages(spark: SparkSession, root: str, pages: int = I.DIRECTORY_PAGES) -> DataFrame:
    """Directory listing pages 1 to ``pages`` with no capture that shows the listing, to fetch again."""
    return I.missing_directory_pages(snapshots_of(spark, root), pages)


def expand_benefit_urls(spark: SparkSession, root: str) -> DataFrame:
    """One benefits page URL per employment status listed on each benefits index."""
    return I.expand_benefit_urls(snapshots_of(spark, root))


def plan_expected_pages(spark: SparkSession, root: str) -> DataFrame:
    """Expected page URLs per catalog company; only first pages and benefits indexes are parsed, once."""
    parsed = X.parsed_any(snapshots_of(spark, root), where=X.plan_input(), materialize=True, light=True)
    return I.plan_expected_pages(_table(spark, root, "catalog"), parsed=parsed)


def _expected_and_outcomes(spark: SparkSession, root: str):
    """Expected pages and page outcomes from one parse of the sections that have a page plan."""
    parsed = X.parsed_any(snapshots_of(spark, root), sections=[*site.PAGED_SECTIONS, "benefits"], materialize=True, light=True)
    expected = I.plan_expected_pages(_table(spark, root, "catalog"), parsed=parsed)
    outcomes = S.outcomes_from_parsed(parsed)
    return expected, outcomes


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Expected page URLs of each catalog company that have no successful capture."""
    return I.missing_pages(*_expected_and_outcomes(spark, root))


def company_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Expected and successfully captured pages per company and paged section."""
    return I.company_coverage(*_expected_and_outcomes(spark, root))


def recapture_queue(spark: SparkSession, root: str) -> DataFrame:
    """Pages to capture again (missing, or newest capture failed), busiest companies first."""
    return I.recapture_queue(*_expected_and_outcomes(spark, root))


def recapture_shards(spark: SparkSession, root: str, shards: int = 8, target: str | None = None) -> DataFrame:
    """Split the recapture queue into worker shards of equal page counts, one folder each.

    Pages are ordered by company, section and URL and cut into contiguous runs, so a
    company's pages stay in one shard unless it alone fills more than a shard, in
    which case it continues in the next one.
    """
    queue = I.recapture_queue(*_expected_and_outcomes(spark, root))
    order = [F.col(c).asc_nulls_first() for c in ("employer_code", "section", "url")]
    out = _folder(spark, target, "recapture-shards")
    C.contiguous_shards(queue, order, shards).write.mode("overwrite").partitionBy("shard").parquet(out)
    return spark.read.parquet(out).select("employer_code", "section", "url", "reason", F.col("shard").cast("int"))


# ---------------------------------------------------------------------------------
# Status
# ---------------------------------------------------------------------------------


def classify_page_outcomes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Outcome of every captured page and phase; failed ones are written as a reject table.

    Pages are parsed once: the outcomes are written, and the reject table is cut from
    the written outcomes rather than from a second pass over the page bodies.
    """
    out = _folder(spark, target, "outcomes")
    S.classify_page_outcomes(snapshots_of(spark, root)).write.mode("overwrite").parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    outcomes.filter(~F.col("ok")).write.mode("overwrite").parquet(f"{out}/rejects")
    return outcomes


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed page outcomes counted by run, section, phase and error kind."""
    return S.failure_breakdown(S.classify_page_outcomes(snapshots_of(spark, root)))


def section_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per run, company and section: success, abort, page and failure counts."""
    return S.section_outcomes(S.classify_page_outcomes(snapshots_of(spark, root)))


def company_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run and company, the status code the crawler would have stored."""
    return S.company_status(S.section_outcomes(S.classify_page_outcomes(snapshots_of(spark, root))))


def company_status_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Per run and company, a status that only counts fully captured sections in order."""
    return S.company_status_corrected(S.classify_page_outcomes(snapshots_of(spark, root)))


def track_company_progress(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Crawl status per run and company, with each company in the work queue under
    ``target`` set to the status of its latest run."""
    out = _folder(spark, target, "work-queue")
    progress = staged(S.crawl_progress(S.classify_page_outcomes(snapshots_of(spark, root))), "progress")
    queue = Q.current_queue(spark, root, out)
    changed = S.update_work_status_from_progress(queue, progress).subtract(queue)
    Q.record_changes(spark, root, out, staged(S.with_change_time(changed), "changed-status"))
    return progress.select("run_id", "employer_code", "status")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl run: captured and failed pages and the seconds from first to last capture."""
    return S.run_summary(snapshots_of(spark, root))


def select_pending_companies(spark: SparkSession, root: str, n: int = 100, target: str | None = None) -> DataFrame:
    """Pick pending companies of the work queue under ``target`` and log their claim (status 1).

    The next call picks others. One job at a time claims companies of a queue.
    """
    out = _folder(spark, target, "work-queue")
    picked = staged(S.select_pending(Q.current_queue(spark, root, out), n), "selected")
    S.claim_updates(picked).write.mode("append").parquet(f"{out}/status_log")
    return picked


def merge_work_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the input's ``status_updates`` into the work queue under ``target``; return its new version.

    An update older than what the queue has recorded for a company changes nothing.
    """
    updates = S.latest_updates(_table(spark, root, "status_updates"))
    return Q.record_changes(spark, root, _folder(spark, target, "work-queue"), updates)


def merge_reviews_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert extracted reviews into a reviews table keyed by URL path and card position."""
    snaps = snapshots_of(spark, root)
    pages = X.review_pages(snaps)
    rows = X.review_rows(pages)
    table = _folder(spark, target, "reviews-upsert")
    M.merge_reviews(spark, table, rows)
    return M.read_reviews_table(spark, table)


# ---------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------


def latest_capture_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The newest successful capture of each page URL, host ignored."""
    return A.latest_capture_per_url(snapshots_of(spark, root))


def company_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per company: reviews, mean card rating and recommend shares from the newest captures."""
    return A.company_review_summary(X.review_rows(A.newest_pages(X.review_pages(snapshots_of(spark, root))), X.CORRECTED))


def rating_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Each company's published overall rating against the mean rating of its review cards."""
    pages = A.newest_pages(X.review_pages(snapshots_of(spark, root)))
    summary = A.company_review_summary(X.review_rows(pages, X.CORRECTED))
    return A.rating_drift_check(X.overall_rating_rows(pages), summary)


def review_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Review cards per company and month of their date, newest capture of each page only."""
    pages = A.newest_pages(X.review_pages(snapshots_of(spark, root)))
    return A.review_volume_by_month(X.review_rows(pages, X.CORRECTED))


def review_ratings_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Review cards and mean rating per company and reviewer location, newest captures only."""
    pages = A.newest_pages(X.review_pages(snapshots_of(spark, root)))
    return A.review_ratings_by_location(X.review_rows(pages, X.CORRECTED))


def industry_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Published company ratings per industry and headquarters country."""
    keyed = C.extract_employer_keys(_table(spark, root, "catalog"))
    profiles = C.type_company_profiles(keyed, keep=("company_name", "employer_code"))
    overall = X.overall_rating_rows(X.review_state_pages(snapshots_of(spark, root), first_only=True))
    return A.industry_rating_summary(profiles, overall)


def salary_title_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per company and job title: salary rows and distinct total-pay texts."""
    return A.salary_title_stats(X.extract_company_salaries_corrected(snapshots_of(spark, root)))


def salary_pay_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Salary pay texts as yearly USD amounts, with per-title medians across companies, newest captures only."""
    pages = A.newest_pages(X.salary_pages(snapshots_of(spark, root)))
    return A.salary_pay_amounts(X.salary_rows(pages, X.CORRECTED))


def benefit_ratings_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Per company and employment status, the newest benefits rating and rating count."""
    return A.benefit_ratings_by_status(X.benefit_rows(X.benefits_pages(snapshots_of(spark, root))))


def benefit_rating_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the spread of its newest benefit ratings across employment statuses."""
    return A.benefit_rating_spread(benefit_ratings_by_status(spark, root))


def company_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog company: published rating and record counts of every entity table.

    Every captured page is parsed once (and written once with ``checkpoint()``); each
    entity's crawler-mode rows are then taken from the parsed pages.
    """
    parsed, entities = _entities_from_one_pass(spark, root)
    first_reviews = X.section_view(parsed, "reviews", F.col("page_no") == 1).withColumn(
        "page", F.struct(F.col("page.app_state").alias("app_state")))
    companies = C.catalog_companies(_table(spark, root, "catalog"))
    return A.company_scorecard(companies, entities, X.overall_rating_rows(first_reviews))


def extraction_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How much of what each company's pages declare was extracted, per paged section.

    The declared total is that of the company's newest first page (thousands commas
    read); extracted rows are the corrected-mode rows of the newest capture of each page.
    """
    snaps = snapshots_of(spark, root)
    parsed = X.parsed_any(snaps, sections=list(site.PAGED_SECTIONS), materialize=True)
    declared = I.latest_per_key(I.totals_from_parsed(parsed, I.CORRECTED), ["total"], ["employer_code", "section"])
    rows = (X.review_rows(X.section_view(parsed, "reviews"), X.CORRECTED).withColumn("section", F.lit("reviews"))
            .select("page_id", "employer_code", "section")
            .unionByName(X.salary_rows(X.section_view(parsed, "salaries"), X.CORRECTED)
                         .select("page_id", "employer_code", F.lit("salaries").alias("section")))
            .unionByName(X.interview_rows(X.section_view(parsed, "interviews"), X.CORRECTED)
                         .select("page_id", "employer_code", F.lit("interviews").alias("section"))))
    fetched = parsed.filter(F.col("page").isNotNull())
    return A.extraction_completeness(declared, rows, A.newest_captures(fetched))


def diversity_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the highest and lowest diversity-dialog rating and the gap between them."""
    return A.diversity_gap(X.extract_company_diversity(snapshots_of(spark, root)))


def approx_reviews_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct review cards per company (HyperLogLog++), for dashboards."""
    rows = X.review_rows(X.review_pages(snapshots_of(spark, root)))
    return A.approx_reviews_per_company(rows)


def approx_review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of pro-text length per company."""
    return A.approx_review_length_quantiles(X.extract_company_reviews(snapshots_of(spark, root)))


def company_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the status it reached in each crawl run and the run that first completed it."""
    return H.company_status_history(company_status(spark, root), run_summary(spark, root))


def company_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the periods in which its published overall rating stayed the same."""
    return H.company_rating_history(X.overall_rating_rows(X.review_state_pages(snapshots_of(spark, root), first_only=True)))


def track_reviews_across_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct review of a company once, with its first and last sighting."""
    pages = X.review_pages(snapshots_of(spark, root)).filter(F.col("page.parse_error").isNull())
    cards = pages.select("page_id", "employer_code", "fetched_at", F.explode("page.cards").alias("card"))
    return H.distinct_reviews(cards.select("page_id", "employer_code", "fetched_at", *[F.col(f"card.{f}").alias(f) for f in H.CARD_FIELDS]))


def distinctive_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the ten words that most set its reviewers' complaints apart from those about others."""
    # Copies are dropped once only the complaints are left of each page, so nothing else is shuffled or stored.
    complaints = X.review_pages(snapshots_of(spark, root), dedupe=False).select(
        "page_id", "url", "fetched_at", "employer_code", "page.parse_error", F.col("page.cards.con").alias("cons")).dropDuplicates(["page_id"])
    newest = staged(A.newest_pages(complaints).where("parse_error is null").select("employer_code", "cons"), "newest-complaints")
    return H.distinctive_words(newest.select("employer_code", F.explode("cons").alias("con")))


def review_rating_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each sub-rating goes along with the overall rating that reviewers give."""
    return H.rating_drivers(X.review_rows(A.newest_pages(X.review_pages(snapshots_of(spark, root))), X.CORRECTED))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "site", "A", "C", "X", "I", "S", "H", "M", "FS", "annotations",
    "new_work_dir", "staged", "route_columns", "of_companies", "read_table", "read_snapshots", "snapshots_of"}]
