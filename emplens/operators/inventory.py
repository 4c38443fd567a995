"""Page inventory: which pages each company has, which were captured, which are missing.

Totals are read from captured first pages, turned into page counts, and expanded
into expected URLs with ``sequence``/``explode``. Missing pages are an anti-join of
expected URL paths against successful captures (host ignored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emplens.functions import site
from emplens.operators import extract as X
from emplens.operators.catalog import catalog_companies, section_url
from emplens.operators.routing import path_of, with_route

CRAWLER = X.CRAWLER
CORRECTED = X.CORRECTED


def _first_number(text: Column, pattern: str) -> Column:
    """First match of ``pattern`` in ``text``, commas removed, as bigint; NULL if none."""
    first = F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
    return F.regexp_replace(first, ",", "").try_cast("bigint")


def _first_pages(snapshots: DataFrame, section: str) -> DataFrame:
    # The light pass reads footers and totals without the text of any record.
    return X.section_view(X.parsed_any(snapshots, sections=[section], where=F.col("page_no") == 1, light=True), section)


def review_total_rows(pages: DataFrame) -> DataFrame:
    """Review totals of parsed first review pages, with capture time and URL."""
    ok = pages.filter(F.col("page.parse_error").isNull())
    found = F.coalesce(F.col("page.footer_found"), F.lit(False))
    return ok.select(
        "page_id", "employer_code", "slug", "url", "run_id", "fetched_at",
        F.when(found, _first_number(F.col("page.footer_text"), site.REVIEW_TOTAL_PATTERN)).alias("total"),
        F.when(~found, F.lit("no_footer")).alias("extract_error"),
    )


def review_totals(snapshots: DataFrame) -> DataFrame:
    """Total review count of each captured first review page, from its footer."""
    return review_total_rows(_first_pages(snapshots, "reviews")).select(
        "page_id", "employer_code", "slug", "total", "extract_error")


def interview_total_rows(pages: DataFrame) -> DataFrame:
    """Interview totals of parsed first interview pages, with capture time and URL."""
    ok = pages.filter(F.col("page.parse_error").isNull())
    found = F.coalesce(F.col("page.footer_found"), F.lit(False))
    return ok.select(
        "page_id", "employer_code", "slug", "url", "run_id", "fetched_at",
        F.when(found, _first_number(F.col("page.footer_text"), site.INTERVIEW_TOTAL_PATTERN)).alias("total"),
        F.when(~found, F.lit("no_footer")).alias("extract_error"),
    )


def interview_totals(snapshots: DataFrame) -> DataFrame:
    """Total interview count of each captured first interview page, from its footer."""
    return interview_total_rows(_first_pages(snapshots, "interviews")).select(
        "page_id", "employer_code", "slug", "total", "extract_error")


def salary_total_rows(pages: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Salary totals from the paragraph after the last ``nav``.

    Crawler mode: digits only, so ``6,960`` reads as 6. Corrected: commas accepted.
    """
    pattern = site.SALARY_TOTAL_PATTERN if mode == CRAWLER else site.SALARY_TOTAL_PATTERN_COMMAS
    ok = pages.filter(F.col("page.parse_error").isNull())
    return ok.select(
        "page_id", "employer_code", "slug", "url", "run_id", "fetched_at",
        _first_number(F.col("page.total_text"), pattern).alias("total"),
        F.when(F.col("page.total_text").isNull(), F.lit("no_total")).alias("extract_error"),
    )


def salary_totals(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Salary totals of each captured first salary page."""
    return salary_total_rows(_first_pages(snapshots, "salaries"), mode).select(
        "page_id", "employer_code", "slug", "total")


def _union_totals(reviews: DataFrame, salaries: DataFrame, interviews: DataFrame, mode: str) -> DataFrame:
    cols = ["page_id", "employer_code", "slug", "url", "run_id", "fetched_at", "total"]
    parts = [review_total_rows(reviews).select(*cols).withColumn("section", F.lit("reviews")),
             salary_total_rows(salaries, mode).select(*cols).withColumn("section", F.lit("salaries")),
             interview_total_rows(interviews).select(*cols).withColumn("section", F.lit("interviews"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def all_totals(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Totals of the three paged sections, with section, slug, url and capture time.

    Only first pages reach the page pass, each once.
    """
    first = (F.col("page_no") == 1) & F.col("section").isin(*site.PAGED_SECTIONS)
    return totals_from_parsed(X.parsed_any(snapshots, where=first, materialize=True, light=True), mode)


def totals_from_parsed(parsed: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """As ``all_totals``, from pages already parsed with the all-sections pass."""
    first = F.col("page_no") == 1
    return _union_totals(X.section_view(parsed, "reviews", first), X.section_view(parsed, "salaries", first),
                         X.section_view(parsed, "interviews", first), mode)


def num_pages(total: Column, section: Column, mode: str = CRAWLER) -> Column:
    """Pages for a total: crawler mode rounds half to even, corrected mode rounds up.

    NULL or a zero result becomes 1 page; interviews stop at the crawl's limit.
    """
    size = F.when(section == "reviews", F.lit(site.PAGE_SIZE["reviews"])) \
        .when(section == "salaries", F.lit(site.PAGE_SIZE["salaries"])) \
        .when(section == "interviews", F.lit(site.PAGE_SIZE["interviews"]))
    ratio = total.cast("double") / size
    pages = F.bround(ratio, 0) if mode == CRAWLER else F.ceil(ratio)
    pages = pages.try_cast("int")
    pages = F.when(pages.isNull() | (pages == 0), F.lit(1)).otherwise(pages)
    return F.when(section == "interviews", F.least(pages, F.lit(site.INTERVIEW_PAGE_LIMIT))).otherwise(pages).cast("int")


def page_count_rows(totals: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Add ``num_pages`` to rows of section totals."""
    return totals.withColumn("num_pages", num_pages(F.col("total"), F.col("section"), mode))


def page_counts(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Page counts per captured first page of reviews, salaries and interviews."""
    return page_count_rows(all_totals(snapshots, mode), mode).select(
        "page_id", "employer_code", "section", "total", "num_pages")


def expand_page_rows(counts: DataFrame, host: str = site.DEFAULT_HOST) -> DataFrame:
    """One row per page 1..num_pages with its URL; expanding happens where the count is."""
    pages = counts.withColumn("page_no", F.explode(F.sequence(F.lit(1), F.col("num_pages"))))
    url = F.lit(None).cast("string")
    for name in site.PAGED_SECTIONS:
        url = F.when(F.col("section") == name,
                     section_url(name, F.col("slug"), F.col("employer_code"), F.col("page_no"), host=host)).otherwise(url)
    return pages.withColumn("url", url)


def expand_page_urls(snapshots: DataFrame, mode: str = CRAWLER, host: str = site.DEFAULT_HOST) -> DataFrame:
    """One URL per expected page of each counted section."""
    counts = page_count_rows(all_totals(snapshots, mode), mode)
    return expand_page_rows(counts, host).select(
        "page_id", "employer_code", "section", F.col("page_no").cast("int").alias("page_no"), "url")


def expand_benefit_rows(options: DataFrame, host: str = site.DEFAULT_HOST) -> DataFrame:
    """One benefits URL per listed employment status (no statuses, no rows)."""
    rows = options.select("*", F.posexplode("statuses").alias("pos", "employment_status"))
    return rows.withColumn("url", section_url(
        "benefits_status", F.col("slug"), F.col("employer_code"), status=F.col("employment_status"), host=host))


def expand_benefit_urls(snapshots: DataFrame, mode: str = CRAWLER, host: str = site.DEFAULT_HOST) -> DataFrame:
    """One benefits page URL per employment status of each captured benefits index."""
    options = X.benefit_option_rows(X.benefits_pages(snapshots), mode)
    return expand_benefit_rows(options, host).select(
        "page_id", "employer_code", F.col("pos").cast("int").alias("pos"), "employment_status", "url")


def latest_per_key(rows: DataFrame, value_cols: list[str], partition: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest (fetched_at, page_id); NULL time lowest."""
    best = F.max(F.struct(F.col("fetched_at").alias("_t"), F.col("page_id").alias("_p"),
                          *[F.col(c).alias(c) for c in value_cols]))
    return rows.groupBy(*partition).agg(best.alias("_b")).select(
        *partition, *[F.col("_b." + c).alias(c) for c in value_cols])


def plan_expected_pages(catalog: DataFrame, snapshots: DataFrame | None = None, mode: str = CRAWLER,
                        host: str = site.DEFAULT_HOST, parsed: DataFrame | None = None) -> DataFrame:
    """Every page URL each catalog company should have, from its latest first-page captures.

    Paged sections: the latest successful first-page capture's total sets the page count
    (one page when there is no capture). Benefits: one row per status of the latest
    benefits index capture; none without an index or statuses. Pass ``parsed`` (from
    ``parsed_any``) to reuse pages another branch of the same query already parsed.
    """
    companies = catalog_companies(catalog)
    if parsed is not None:
        raw_totals = totals_from_parsed(parsed, mode)
        benefit_pages = X.section_view(parsed, "benefits").withColumn(
            "employment_status", X.employment_status_of(F.col("url")))
    else:
        raw_totals = all_totals(snapshots, mode)
        benefit_pages = X.benefits_pages(snapshots)
    totals = latest_per_key(raw_totals, ["total"], ["employer_code", "section"])
    sections = F.array(*[F.lit(s) for s in site.PAGED_SECTIONS])
    grid = companies.withColumn("section", F.explode(sections))
    counted = grid.join(totals, ["employer_code", "section"], "left").withColumn(
        "num_pages", num_pages(F.col("total"), F.col("section"), mode))
    paged = expand_page_rows(counted, host).select(
        "employer_code", "slug", "section", F.col("page_no").cast("int").alias("page_no"),
        F.lit(None).cast("string").alias("employment_status"), "url")

    options = X.benefit_option_rows(benefit_pages, mode)
    latest_index = latest_per_key(options, ["statuses"], ["employer_code"])
    benefit = companies.join(latest_index, "employer_code", "inner").select(
        "employer_code", "slug", F.explode("statuses").alias("employment_status"))
    benefit = benefit.select(
        "employer_code", "slug", F.lit("benefits").alias("section"), F.lit(None).cast("int").alias("page_no"),
        "employment_status",
        section_url("benefits_status", F.col("slug"), F.col("employer_code"), status=F.col("employment_status"),
                    host=host).alias("url"))
    return paged.unionByName(benefit)


def succeeded_page_paths(outcomes: DataFrame) -> DataFrame:
    """Distinct URL paths (host removed) that have a successful page-phase outcome."""
    return (outcomes.filter((F.col("phase") == "page") & F.col("ok"))
            .select(path_of(F.col("url")).alias("_path")).distinct())


def missing_pages(expected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Expected rows whose URL path has no successful page capture."""
    done = succeeded_page_paths(outcomes)
    keyed = expected.withColumn("_path", path_of(F.col("url")))
    return keyed.join(done, "_path", "left_anti").drop("_path")


def company_coverage(expected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Expected and captured page counts per company and paged section."""
    done = succeeded_page_paths(outcomes).withColumn("_done", F.lit(True))
    keyed = expected.filter(F.col("section").isin(*site.PAGED_SECTIONS)).withColumn("_path", path_of(F.col("url")))
    marked = keyed.join(done, "_path", "left")
    agg = marked.groupBy("employer_code", "section").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.coalesce(F.col("_done"), F.lit(False))).alias("captured"))
    return agg.withColumn("coverage", (F.col("captured") / F.col("expected")).cast("double"))


def recapture_queue(expected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pages to capture again: missing ones, and ones whose newest page capture failed.

    ``reason`` is ``failed`` when any capture of the page exists, else ``missing``.
    Busiest companies (most queued pages) come first.
    """
    keyed_outcomes = outcomes.withColumn("_path", path_of(F.col("url")))
    seen = keyed_outcomes.select("_path").distinct().withColumn("_seen", F.lit(True))
    pages = keyed_outcomes.filter(F.col("phase") == "page").groupBy("_path").agg(
        F.max(F.struct(F.col("fetched_at").alias("t"), F.col("page_id").alias("p"),
                       F.col("ok").alias("ok"))).alias("_newest"),
        F.max(F.col("ok").cast("int")).alias("_any_ok"))
    keyed = (expected.withColumn("_path", path_of(F.col("url")))
             .join(pages, "_path", "left").join(seen, "_path", "left"))
    never_ok = F.coalesce(F.col("_any_ok"), F.lit(0)) == 0
    newest_failed = F.col("_newest").isNotNull() & ~F.col("_newest.ok")
    queued = keyed.filter(never_ok | newest_failed)
    reason = F.when(F.coalesce(F.col("_seen"), F.lit(False)), F.lit("failed")).otherwise(F.lit("missing"))
    out = queued.select("employer_code", "section", "url", reason.alias("reason")).dropDuplicates(
        ["employer_code", "section", "url"])
    load = out.groupBy("employer_code").agg(F.count(F.lit(1)).alias("_load"))
    return out.join(load, "employer_code").orderBy(F.desc("_load"), "employer_code", "section", "url").drop("_load")


# ---------------------------------------------------------------------------------
# Directory listing
# ---------------------------------------------------------------------------------
DIRECTORY_PAGES = 100


def directory_urls(spark, pages: int = DIRECTORY_PAGES, host: str = site.DEFAULT_HOST) -> DataFrame:
    """The directory listing's pages 1..``pages`` with their URLs."""
    before, after = site.URL_TEMPLATES["directory"].split("{n}")
    page_no = F.col("id").cast("int")
    return spark.range(1, pages + 1).select(
        page_no.alias("page_no"), F.concat(F.lit(host + before), page_no.cast("string"), F.lit(after)).alias("url"))


def missing_directory_pages(snapshots: DataFrame, pages: int = DIRECTORY_PAGES,
                            host: str = site.DEFAULT_HOST) -> DataFrame:
    """Directory pages 1..``pages`` with no capture that shows the listing.

    A listing page counts as captured when it was fetched and holds the ``Explore``
    block. Only that page is lost when a capture fails, so these rows are exactly
    what a retry has to fetch. ``attempts`` counts every capture of the page number.
    """
    pages_df = X.parsed_pages(snapshots, "directory")
    good = pages_df.filter(F.col("page.parse_error").isNull() & F.col("page.explore_found")).select(
        "page_no").distinct()
    tried = (with_route(snapshots.select("page_id", "url").dropDuplicates(["page_id"]))
             .filter(F.col("section") == "directory")
             .groupBy("page_no").agg(F.count(F.lit(1)).alias("attempts")))
    expected = directory_urls(snapshots.sparkSession, pages, host)
    missing = expected.join(good, "page_no", "left_anti")
    return missing.join(tried, "page_no", "left").select(
        "page_no", "url", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))
