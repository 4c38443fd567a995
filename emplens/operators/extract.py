"""Extraction jobs: captured page tables to record tables.

Pattern for every section: route and filter the captures (pushed to the scan), run
one Arrow page pass that swaps ``html`` for a struct of raw field arrays, drop
redelivered copies on ``page_id`` (inside the pass when the input was hash-spread on
it, else by a shuffle of parsed rows, never page bodies), then explode and shape the
rows with built-in expressions. No step groups by
company, so a company holding a third of all pages spreads over as many tasks as
its pages fill.

Jobs with a ``mode`` reproduce the crawler's original behaviour by default
(``"crawler"``) and apply the documented fixes with ``"corrected"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emplens.functions import site
from emplens.session import staged
from emplens.functions.arrow_pass import parse_pages
from emplens.operators.routing import section_pages, with_route

CRAWLER = "crawler"
CORRECTED = "corrected"

PAGE_KEYS = ["page_id", "employer_code", "slug", "page_no"]


def parsed_pages(snapshots: DataFrame, section: str, pass_name: str | None = None,
                 extra_columns=(), where: Column | None = None, dedupe: bool = True) -> DataFrame:
    """Successful captures of one section, parsed once, one row per page_id.

    Columns: page_id, url, run_id, fetched_at, section, slug, employer_code, page_no,
    any ``extra_columns``, and ``page`` (the pass's struct). ``where`` narrows the
    routed pages before any page body reaches Python. ``dedupe=False`` skips the
    redelivery cleanup for inputs already unique on page_id, and for callers that
    drop copies themselves once only the fields they need are left.
    """
    cols = ["page_id", "url", "html", "run_id", "fetched_at", *extra_columns]
    pages = section_pages(snapshots, section, cols)
    if where is not None:
        pages = pages.filter(where)
    return parse_pages(pages, pass_name or section, dedupe_key="page_id" if dedupe else None)


def parsed_any(snapshots: DataFrame, sections=None, where: Column | None = None,
               materialize: bool = False, light: bool = False) -> DataFrame:
    """Every routed capture (of ``sections``, or all), parsed once with the all-sections pass.

    Failed fetches keep their row with a NULL ``page``; ``where`` narrows the routed
    rows before parsing. With ``light``, pages carry only what outcomes, totals and
    benefit options need (flags, counts, footers, option lists) and no record text, so
    they must not feed record extraction. With ``materialize``, the parsed pages are written once as
    Parquet to the shared work folder, so a query that branches several ways (records and
    outcomes, totals and benefit options) scans and parses each page body once, each branch
    reads only its columns, and a lost executor re-reads the files instead of re-parsing.
    """
    routed = with_route(snapshots.select("page_id", "url", "html", "run_id", "fetched_at", "fetch_error"))
    wanted = F.col("section").isNotNull() if sections is None else F.col("section").isin(*sections)
    if where is not None:
        wanted = wanted & where
    routed = routed.filter(wanted).withColumn("html", F.when(F.col("fetch_error").isNull(), F.col("html")))
    pass_name = "any_outcomes" if light else "any"
    if not materialize:
        return parse_pages(routed, pass_name, arg_col="section", dedupe_key="page_id")
    return drop_stored_copies(parse_pages(routed, pass_name, arg_col="section"), "parsed-pages")


def drop_stored_copies(pages: DataFrame, purpose: str) -> DataFrame:
    """Store ``pages`` and read them back with one row per ``page_id``.

    Only page ids are shuffled to find the repeated ones, which are few. The pages themselves stay where
    they lie, and each use reads only its columns.
    """
    stored = staged(pages.withColumn("_copy", F.monotonically_increasing_id()), purpose)
    repeated = staged(stored.groupBy("page_id").agg(F.min("_copy").alias("_first"), F.count(F.lit(1)).alias("_copies")).where(
        "_copies > 1").select(F.col("page_id").alias("_repeated"), "_first"), "repeated-pages")
    surplus = F.col("page_id").eqNullSafe(F.col("_repeated")) & (F.col("_copy") > F.col("_first"))
    return stored.join(repeated, surplus, "left_anti").drop("_copy")


def plan_input() -> Column:
    """Captures that can set a company's page plan: first pages of paged sections, benefits indexes."""
    return ((F.col("page_no") == 1) & F.col("section").isin(*site.PAGED_SECTIONS)) | (
        (F.col("section") == "benefits") & ~F.col("url").contains(site.EMPLOYMENT_STATUS_PARAM))


def section_view(parsed: DataFrame, section: str, where: Column | None = None) -> DataFrame:
    """The successfully fetched pages of one section, with ``page`` narrowed to that section's struct."""
    view = parsed.filter((F.col("section") == section) & F.col("fetch_error").isNull()
                         & F.col(f"page.{section}").isNotNull())
    if where is not None:
        view = view.filter(where)
    return view.withColumn("page", F.col(f"page.{section}"))


# ---------------------------------------------------------------------------------
# Reviews
# ---------------------------------------------------------------------------------
def _int_array(values: Column) -> Column:
    return F.transform(values, lambda x: x.try_cast("int"))


def subrating_arrays(state: Column, mode: str = CRAWLER) -> dict[str, Column]:
    """All values of each sub-rating key in the page state, in text order.

    Crawler mode: ``"key":digits`` only, so ``null`` or a space after the colon is skipped
    and ``4.5`` reads as 4. Corrected: spaces are allowed and ``null`` keeps its place.
    """
    out = {}
    for key, name in site.SUBRATING_KEYS:
        if mode == CRAWLER:
            pattern = f'"{key}":(\\d+)'
        else:
            pattern = f'"{key}":\\s*(null|\\d+)'
        out[name] = _int_array(F.regexp_extract_all(state, F.lit(pattern), 1))
    return out


def company_metrics(state: Column) -> dict[str, Column]:
    """Last value of each company metric in the page state, as text, NULL when absent."""
    out = {}
    for key, name in site.COMPANY_METRIC_KEYS:
        number = r"(\d+)" if key == "reviewCount" else r"(\d+(?:\.\d+)?)"
        matches = F.regexp_extract_all(state, F.lit(f'"{key}":{number}'), 1)
        out[name] = F.try_element_at(matches, F.lit(-1))
    return out


def review_pages(snapshots: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parsed review pages (one per page_id, unless ``dedupe`` is off)."""
    return parsed_pages(snapshots, "reviews", dedupe=dedupe)


def review_state_pages(snapshots: DataFrame, first_only: bool = False) -> DataFrame:
    """Review pages with only their state script pulled out (``page.app_state``).

    ``first_only`` keeps page 1 of each company's listing, and the filter runs before
    any page body reaches Python.
    """
    where = (F.col("page_no") == 1) if first_only else None
    return parsed_pages(snapshots, "reviews", pass_name="review_state", where=where)


def review_rows(pages: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """One row per card of already parsed review pages, with verdicts and sub-ratings.

    Crawler mode drops a page whose icons broke the crawler (a card without an icon
    container, or a recognised icon past the third) and assigns the page-wide verdict
    lists by position; corrected mode keeps every page and reads each card's own icons.
    """
    if mode == CRAWLER:
        pages = pages.filter(F.col("page.page_verdict_error").isNull())
    pages = pages.filter(F.col("page.parse_error").isNull())
    subs = subrating_arrays(F.col("page.app_state"), mode)
    # The state is scanned once per page here. Expressions written in the same select
    # as a generator are evaluated after it, once per card, so they go in their own
    # projection below the explode.
    per_page = pages.select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no",
        F.col("page.page_recommend").alias("_rec"),
        F.col("page.page_ceo_approval").alias("_ceo"),
        F.col("page.page_business_outlook").alias("_out"),
        *[c.alias("_sub_" + n) for n, c in subs.items()],
        F.col("page.cards").alias("_cards"),
    )
    exploded = per_page.select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no", "_rec", "_ceo", "_out",
        *["_sub_" + n for n in subs],
        F.posexplode("_cards").alias("pos", "card"),
    )
    if mode == CRAWLER:
        verdicts = [F.get(F.col(src), F.col("pos")).alias(name)
                    for src, name in zip(("_rec", "_ceo", "_out"), site.VERDICT_COLUMNS)]
    else:
        verdicts = [F.get(F.col("card.icons"), F.lit(i)).alias(name)
                    for i, name in enumerate(site.VERDICT_COLUMNS)]
    return exploded.select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("card." + f).alias(f) for f in
          ("rating", "title", "date", "employee", "employee_details", "location")],
        *verdicts,
        F.col("card.pro").alias("pro"),
        F.col("card.con").alias("con"),
        *[F.get(F.col("_sub_" + n), F.col("pos")).alias("rating_" + n) for n, _ in
          [(name, None) for _, name in site.SUBRATING_KEYS]],
    )


REVIEW_COLUMNS = [
    "page_id", "employer_code", "slug", "page_no", "pos", "rating", "title", "date", "employee",
    "employee_details", "location", "recommend", "ceo_approval", "business_outlook", "pro", "con",
    "rating_work_life_balance", "rating_culture_and_values", "rating_diversity_and_inclusion",
    "rating_senior_leadership", "rating_career_opportunities", "rating_compensation_and_benefits",
]
REVIEW_CORRECTED_COLUMNS = [
    "page_id", "pos", "employer_code", "rating", "title", "recommend", "ceo_approval",
    "business_outlook", "rating_work_life_balance", "rating_culture_and_values",
    "rating_diversity_and_inclusion", "rating_senior_leadership", "rating_career_opportunities",
    "rating_compensation_and_benefits",
]


def extract_company_reviews(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Review records: one row per card with text, verdicts and six sub-ratings."""
    return review_rows(review_pages(snapshots), mode).select(*REVIEW_COLUMNS)


def extract_company_reviews_corrected(snapshots: DataFrame) -> DataFrame:
    """Review rows in corrected mode (per-card verdicts, tolerant sub-ratings)."""
    return review_rows(review_pages(snapshots), CORRECTED).select(*REVIEW_CORRECTED_COLUMNS)


def extract_review_cards(snapshots: DataFrame) -> DataFrame:
    """One row per review card with its eight text fields."""
    pages = review_pages(snapshots).filter(F.col("page.parse_error").isNull())
    return pages.select("page_id", F.posexplode("page.cards").alias("pos", "card")).select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        *[F.col("card." + f).alias(f) for f in
          ("rating", "title", "date", "employee", "employee_details", "location", "pro", "con")],
    )


def classify_review_verdicts(snapshots: DataFrame) -> DataFrame:
    """Per card: the first matching icon test at icon index 0, 1 and 2, else NULL."""
    pages = review_pages(snapshots).filter(F.col("page.parse_error").isNull())
    return pages.select("page_id", F.posexplode("page.cards").alias("pos", "card")).select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        *[F.get(F.col("card.icons"), F.lit(i)).alias(name) for i, name in enumerate(site.VERDICT_COLUMNS)],
    )


def extract_review_subratings(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Per review page: the six sub-rating arrays read from its page state."""
    pages = review_state_pages(snapshots).filter(F.col("page.parse_error").isNull())
    subs = subrating_arrays(F.col("page.app_state"), mode)
    return pages.select("page_id", *[c.alias(n) for n, c in subs.items()])


def extract_app_state(snapshots: DataFrame) -> DataFrame:
    """Per review page: the first script body that holds the application state, or ''."""
    pages = review_state_pages(snapshots)
    return pages.select("page_id", "employer_code", "page_no",
                        F.coalesce(F.col("page.app_state"), F.lit("")).alias("app_state"))


METRIC_COLUMNS = [name for _, name in site.COMPANY_METRIC_KEYS]


def overall_rating_rows(pages: DataFrame) -> DataFrame:
    """Company metrics of parsed first review pages; one row per page even if all NULL."""
    first = pages.filter(F.col("page_no") == 1)
    metrics = company_metrics(F.coalesce(F.col("page.app_state"), F.lit("")))
    return first.select("page_id", "employer_code", "slug", "url", "run_id", "fetched_at",
                        *[c.alias(n) for n, c in metrics.items()])


def extract_overall_ratings(snapshots: DataFrame) -> DataFrame:
    """Company metrics of each captured first review page, one row per page."""
    return overall_rating_rows(review_state_pages(snapshots, first_only=True)).select(
        "page_id", "employer_code", "slug", *METRIC_COLUMNS)


# ---------------------------------------------------------------------------------
# Salaries
# ---------------------------------------------------------------------------------
def salary_pages(snapshots: DataFrame) -> DataFrame:
    """Parsed salary pages (one per page_id)."""
    return parsed_pages(snapshots, "salaries")


def salary_page_error(mode: str = CRAWLER) -> Column:
    """Why the crawler lost a whole salary page: a row without a cell, or a bad pay detail."""
    if mode != CRAWLER:
        return F.col("page.parse_error")
    rows = F.col("page.rows")
    missing_cell = F.exists(rows, lambda r: ~(r["has_title_cell"] & r["has_pay_cell"]))
    bad_detail = F.exists(rows, lambda r: r["detail"].isNotNull() & (F.size(F.split(r["detail"], r"\|", -1)) != 2))
    return (F.when(F.col("page.parse_error").isNotNull(), F.col("page.parse_error"))
            .when(missing_cell | bad_detail, F.lit("unexpected")))


def _stripped(text: Column) -> Column:
    """``text`` without white space at its ends, line breaks, tabs and no-break spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def salary_rows(pages: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """One row per salary table row.

    Crawler mode drops a page with any damaged row; corrected mode leaves the damaged
    fields NULL and trims the pay parts.
    """
    pages = pages.filter(salary_page_error(mode).isNull())
    exploded = pages.select("page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no",
                            F.posexplode("page.rows").alias("pos", "row"))
    parts = F.split(F.col("row.detail"), r"\|", -1)
    two = F.col("row.detail").isNotNull() & (F.size(parts) == 2)
    base = F.when(two, F.get(parts, 0))
    additional = F.when(two, F.get(parts, 1))
    if mode != CRAWLER:
        base, additional = _stripped(base), _stripped(additional)
    return exploded.select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("row.job_title").alias("job_title"),
        F.col("row.total_pay").alias("total_pay"),
        base.alias("base"), additional.alias("additional"),
    )


SALARY_COLUMNS = ["page_id", "employer_code", "slug", "page_no", "pos", "job_title", "total_pay", "base", "additional"]
SALARY_CORRECTED_COLUMNS = ["page_id", "pos", "employer_code", "job_title", "total_pay", "base", "additional"]


def extract_company_salaries(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """One row per salary table row; crawler mode loses a page with any damaged row."""
    return salary_rows(salary_pages(snapshots), mode).select(*SALARY_COLUMNS)


def extract_company_salaries_corrected(snapshots: DataFrame) -> DataFrame:
    """Salary rows in corrected mode."""
    return salary_rows(salary_pages(snapshots), CORRECTED).select(*SALARY_CORRECTED_COLUMNS)


# ---------------------------------------------------------------------------------
# Interviews
# ---------------------------------------------------------------------------------
def interview_pages(snapshots: DataFrame) -> DataFrame:
    """Parsed interview pages (one per page_id)."""
    return parsed_pages(snapshots, "interviews")


def interview_rows(pages: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Crawler mode: every nested row, with searches running past the row. Corrected:
    outermost rows only, every search kept inside its row."""
    source = "page.rows" if mode == CRAWLER else "page.outer_rows"
    pages = pages.filter(F.col("page.parse_error").isNull())
    return pages.select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no",
        F.posexplode(source).alias("pos", "row"),
    ).select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("row." + f).alias(f) for f in ("title", "application", "interview", "question")],
    )


INTERVIEW_COLUMNS = ["page_id", "employer_code", "slug", "page_no", "pos", "title", "application", "interview", "question"]
INTERVIEW_CORRECTED_COLUMNS = ["page_id", "pos", "employer_code", "title", "application", "interview", "question"]


def extract_company_interviews(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Interview rows; crawler mode by default."""
    return interview_rows(interview_pages(snapshots), mode).select(*INTERVIEW_COLUMNS)


def extract_company_interviews_corrected(snapshots: DataFrame) -> DataFrame:
    """Interview rows in corrected mode."""
    return interview_rows(interview_pages(snapshots), CORRECTED).select(*INTERVIEW_CORRECTED_COLUMNS)


# ---------------------------------------------------------------------------------
# Benefits
# ---------------------------------------------------------------------------------
def employment_status_of(url: Column) -> Column:
    """URL text after the first ``filter.employmentStatus=`` up to the next ``&``, not decoded."""
    marker = site.EMPLOYMENT_STATUS_PARAM
    after = F.split_part(url, F.lit(marker), F.lit(2))
    return F.when(url.contains(marker), F.substring_index(after, "&", 1))


def benefits_pages(snapshots: DataFrame) -> DataFrame:
    """Parsed benefits pages with the employment status read from the URL."""
    pages = parsed_pages(snapshots, "benefits")
    return pages.withColumn("employment_status", employment_status_of(F.col("url")))


def benefit_rows(pages: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """One row per filtered benefits page. Crawler mode loses a page whose rating block
    has no ``strong``; corrected mode gives a NULL rating instead."""
    filtered = pages.filter(F.col("url").contains(site.EMPLOYMENT_STATUS_PARAM)
                            & F.col("page.parse_error").isNull())
    if mode == CRAWLER:
        filtered = filtered.filter(~(F.col("page.rating_block_found") & ~F.col("page.rating_strong_found")))
    return filtered.select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no", "employment_status",
        F.col("page.rating").alias("rating"),
        F.col("page.number_of_ratings").alias("number_of_ratings"),
    )


BENEFIT_COLUMNS = ["page_id", "employer_code", "slug", "employment_status", "rating", "number_of_ratings"]


def extract_company_benefits(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """One benefits row per page filtered by employment status."""
    return benefit_rows(benefits_pages(snapshots), mode).select(*BENEFIT_COLUMNS)


def benefit_option_rows(pages: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Country labels and employment-status values of each benefits index page.

    Crawler mode: only a leading option without a value is dropped; later ones read as
    the text ``None``. Corrected: every option without a value is dropped.
    """
    index = pages.filter(~F.col("url").contains(site.EMPLOYMENT_STATUS_PARAM)
                         & F.col("page.parse_error").isNull())
    values = F.col("page.status_values")
    if mode == CRAWLER:
        lead_dropped = F.when((F.size(values) > 0) & F.get(values, 0).isNull(),
                              F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))).otherwise(values)
        statuses = F.transform(lead_dropped, lambda v: F.coalesce(v, F.lit("None")))
    else:
        statuses = F.filter(values, lambda v: v.isNotNull())
    return index.select("page_id", "url", "run_id", "fetched_at", "employer_code", "slug",
                        F.col("page.countries").alias("countries"), statuses.alias("statuses"))


def benefit_filter_options(snapshots: DataFrame, mode: str = CRAWLER) -> DataFrame:
    """Country labels and employment-status values of each benefits index page."""
    return benefit_option_rows(benefits_pages(snapshots), mode).select(
        "page_id", "employer_code", "slug", "countries", "statuses")


# ---------------------------------------------------------------------------------
# Diversity dialogs
# ---------------------------------------------------------------------------------
def diversity_rows(pages: DataFrame) -> DataFrame:
    """One row per dialog capture that has the dialog, its title and its rating.

    Values are title, rating, percentages and category ratings in document order,
    filling the eleven columns left to right: a missing value shifts later ones left.
    """
    ok = pages.filter(F.col("page.parse_error").isNull() & F.col("page.dialog_found")
                      & F.col("page.title").isNotNull() & F.col("page.overall_rating").isNotNull())
    values = F.concat(F.array(F.col("page.title"), F.col("page.overall_rating")),
                      F.col("page.percentages"), F.col("page.bars"))
    with_values = ok.withColumn("_values", values)
    return with_values.select(
        "page_id", "url", "run_id", "fetched_at", "employer_code", "slug", "page_no",
        *[F.get(F.col("_values"), F.lit(i)).alias(name) for i, name in enumerate(site.DIVERSITY_COLUMNS)],
        F.size("_values").cast("int").alias("n_values"),
    )


DIVERSITY_OUTPUT = ["page_id", "employer_code", "slug", *site.DIVERSITY_COLUMNS, "n_values"]


def extract_company_diversity(snapshots: DataFrame) -> DataFrame:
    """One row per captured diversity dialog that has a title and a rating."""
    return diversity_rows(parsed_pages(snapshots, "diversity")).select(*DIVERSITY_OUTPUT)


# ---------------------------------------------------------------------------------
# Directory listings and overview lookups
# ---------------------------------------------------------------------------------
def directory_link_rows(pages: DataFrame) -> DataFrame:
    """One row per company link of each directory page that shows the listing."""
    ok = pages.filter(F.col("page.parse_error").isNull() & F.col("page.explore_found"))
    return ok.select("page_id", F.posexplode("page.links").alias("pos", "url")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "url")


def extract_directory_links(snapshots: DataFrame) -> DataFrame:
    """Every company link of each directory page that shows the listing, made absolute."""
    return directory_link_rows(parsed_pages(snapshots, "directory"))


def extract_company_overviews(snapshots: DataFrame) -> DataFrame:
    """Per captured lookup: the searched name, final URL and detail lines joined by '; '.

    A failed lookup (fetch error, no page, or no details list) keeps its row with
    NULL url and company_info.
    """
    lookups = snapshots.filter(F.col("query_name").isNotNull()).select(
        "page_id", "url", "html", "fetched_at", "fetch_error", "query_name")
    ok = F.col("fetch_error").isNull() & F.col("html").isNotNull()
    to_parse = lookups.withColumn("html", F.when(ok, F.col("html")))
    parsed = parse_pages(to_parse, "overview", dedupe_key="page_id")
    good = (F.col("page").isNotNull() & F.col("page.parse_error").isNull()
            & F.coalesce(F.col("page.details_found"), F.lit(False)))
    return parsed.select(
        "page_id", "query_name", "fetched_at",
        F.when(good, F.col("url")).alias("url"),
        F.when(good, F.array_join(F.col("page.lines"), "; ")).alias("company_info"),
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB): the page state cut out with a script regex, then the same
# key patterns. Used to test the state-based jobs above.
# ---------------------------------------------------------------------------------
_REVIEW_PAGES_CTE = r"""
WITH p AS (
  SELECT DISTINCT page_id, url, html FROM snapshots WHERE fetch_error IS NULL AND html IS NOT NULL),
r AS (
  SELECT page_id, html, regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', '') AS path FROM p),
rv AS (
  SELECT page_id,
         regexp_extract(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm', 1) AS slug,
         regexp_extract(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm', 2) AS employer_code,
         CAST(regexp_extract(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm', 3) AS INTEGER) AS page_no,
         coalesce(list_filter(regexp_extract_all(html, '(?is)<script(?:\s[^>]*)?>(.*?)</script', 1),
                              lambda x: contains(x, 'window.appCache'))[1], '') AS app_state
  FROM r WHERE regexp_matches(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm([?#].*)?$'))
"""

APP_STATE_SQL = _REVIEW_PAGES_CTE + r"""
SELECT page_id, employer_code, page_no, app_state FROM rv
"""

REVIEW_SUBRATINGS_SQL = _REVIEW_PAGES_CTE + r"""
SELECT page_id,
  list_transform(regexp_extract_all(app_state, '"ratingWorkLifeBalance":(\d+)', 1), lambda x: TRY_CAST(x AS INTEGER)) AS work_life_balance,
  list_transform(regexp_extract_all(app_state, '"ratingCultureAndValues":(\d+)', 1), lambda x: TRY_CAST(x AS INTEGER)) AS culture_and_values,
  list_transform(regexp_extract_all(app_state, '"ratingDiversityAndInclusion":(\d+)', 1), lambda x: TRY_CAST(x AS INTEGER)) AS diversity_and_inclusion,
  list_transform(regexp_extract_all(app_state, '"ratingSeniorLeadership":(\d+)', 1), lambda x: TRY_CAST(x AS INTEGER)) AS senior_leadership,
  list_transform(regexp_extract_all(app_state, '"ratingCareerOpportunities":(\d+)', 1), lambda x: TRY_CAST(x AS INTEGER)) AS career_opportunities,
  list_transform(regexp_extract_all(app_state, '"ratingCompensationAndBenefits":(\d+)', 1), lambda x: TRY_CAST(x AS INTEGER)) AS compensation_and_benefits
FROM rv
"""

OVERALL_RATINGS_SQL = _REVIEW_PAGES_CTE + r"""
SELECT page_id, employer_code, slug,
  regexp_extract_all(app_state, '"overallRating":(\d+(?:\.\d+)?)', 1)[-1] AS overall_rating,
  regexp_extract_all(app_state, '"reviewCount":(\d+)', 1)[-1] AS review_count,
  regexp_extract_all(app_state, '"recommendToFriendRating":(\d+(?:\.\d+)?)', 1)[-1] AS recommend_to_friend_rating,
  regexp_extract_all(app_state, '"ceoRating":(\d+(?:\.\d+)?)', 1)[-1] AS ceo_rating,
  regexp_extract_all(app_state, '"businessOutlookRating":(\d+(?:\.\d+)?)', 1)[-1] AS business_outlook_rating,
  regexp_extract_all(app_state, '"cultureAndValuesRating":(\d+(?:\.\d+)?)', 1)[-1] AS culture_and_values_rating,
  regexp_extract_all(app_state, '"diversityAndInclusionRating":(\d+(?:\.\d+)?)', 1)[-1] AS diversity_and_inclusion_rating,
  regexp_extract_all(app_state, '"careerOpportunitiesRating":(\d+(?:\.\d+)?)', 1)[-1] AS career_opportunities_rating,
  regexp_extract_all(app_state, '"workLifeBalanceRating":(\d+(?:\.\d+)?)', 1)[-1] AS work_life_balance_rating,
  regexp_extract_all(app_state, '"seniorManagementRating":(\d+(?:\.\d+)?)', 1)[-1] AS senior_management_rating,
  regexp_extract_all(app_state, '"compensationAndBenefitsRating":(\d+(?:\.\d+)?)', 1)[-1] AS compensation_and_benefits_rating
FROM rv WHERE page_no = 1
"""
