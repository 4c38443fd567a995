"""Reports over extracted records: company summaries, drift, salary and benefit views.

Per-company figures are keyed aggregations that Spark combines map-side
(``count``, ``avg``, ``max``, HyperLogLog++ and t-digest-like percentile sketches),
so the busiest employer costs one partial aggregate per task, not one hot task.
"Newest" picks use ``max(struct(fetched_at, page_id, ...))`` for the same reason,
instead of a window that would sort each company's rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emplens.session import staged
from emplens.operators.routing import path_of, succeeded


def latest_capture_per_url(snapshots: DataFrame) -> DataFrame:
    """Newest successful capture per URL path (host ignored); NULL time counts lowest."""
    return newest_captures(succeeded(snapshots).select("page_id", "url", "fetched_at").distinct())


def newest_captures(pages: DataFrame) -> DataFrame:
    """Of successful captures (page_id, url, fetched_at), the newest per URL path."""
    best = F.max(F.struct(F.col("fetched_at").alias("fetched_at"), F.col("page_id").alias("page_id")))
    return pages.groupBy(path_of(F.col("url")).alias("path")).agg(best.alias("_b")).select(
        "path", F.col("_b.page_id").alias("page_id"), F.col("_b.fetched_at").alias("fetched_at"))


def newest_pages(pages: DataFrame) -> DataFrame:
    """Of parsed pages, the newest capture of each; the pages are scanned and parsed once."""
    pages = staged(pages, "parsed-pages")
    return pages.join(newest_captures(pages).select("page_id"), "page_id", "left_semi")


def _as_double(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def company_review_summary(reviews: DataFrame) -> DataFrame:
    """Per company: reviews, mean card rating and recommend shares. Pass the newest capture of each page."""
    grouped = reviews.groupBy("employer_code").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(_as_double(F.col("rating"))).alias("mean_rating"),
        F.count_if(F.col("recommend") == "Approve").alias("_approve"),
        F.count_if(F.col("recommend") == "Disapprove").alias("_disapprove"))
    return grouped.select(
        "employer_code", "reviews", "mean_rating",
        (F.col("_approve") / F.col("reviews")).cast("double").alias("approve_share"),
        (F.col("_disapprove") / F.col("reviews")).cast("double").alias("disapprove_share"))


def newest_overall_ratings(overall: DataFrame) -> DataFrame:
    """Published overall rating of each company's newest first review page."""
    best = F.max(F.struct(F.col("fetched_at"), F.col("page_id"), F.col("overall_rating")))
    return overall.groupBy("employer_code").agg(best.alias("_b")).select(
        "employer_code", _as_double(F.col("_b.overall_rating")).alias("published"))


def rating_drift_check(overall: DataFrame, summary: DataFrame) -> DataFrame:
    """Published rating against the mean of extracted card ratings, per company."""
    published = newest_overall_ratings(overall)
    joined = published.join(summary.select("employer_code", F.col("mean_rating").alias("card_mean")), "employer_code")
    both = joined.filter(F.col("published").isNotNull() & F.col("card_mean").isNotNull())
    return both.select("employer_code", "published", "card_mean",
                       (F.col("card_mean") - F.col("published")).alias("diff"))


def salary_title_stats(salaries: DataFrame) -> DataFrame:
    """Per company and job title: salary rows and distinct total-pay texts."""
    rows = salaries.filter(F.col("job_title").isNotNull()).dropDuplicates(["page_id", "pos"])
    return rows.groupBy("employer_code", "job_title").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("total_pay").alias("pay_values"))


# Hours in a working year and months in a year, for hourly and monthly pay.
HOURS_PER_YEAR = 2080
MONTHS_PER_YEAR = 12


def yearly_usd(pay: Column) -> Column:
    """A pay text such as ``$216K``, ``$1.2M``, ``$91/hr`` or ``$5,000/mo`` as yearly USD.

    Only dollar amounts are converted; other currencies and unreadable text give NULL.
    """
    pattern = r"^\s*\$\s*([0-9][0-9,]*(?:\.[0-9]+)?)\s*([KkMm]?)\s*(?:/\s*(hr|hour|yr|year|mo|month))?\s*$"
    amount = F.regexp_replace(F.regexp_extract(pay, pattern, 1), ",", "").try_cast("double")
    scale = F.upper(F.regexp_extract(pay, pattern, 2))
    per = F.lower(F.regexp_extract(pay, pattern, 3))
    value = amount * F.when(scale == "K", F.lit(1_000.0)).when(scale == "M", F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    value = value * (F.when(per.isin("hr", "hour"), F.lit(float(HOURS_PER_YEAR)))
                     .when(per.isin("mo", "month"), F.lit(float(MONTHS_PER_YEAR)))
                     .otherwise(F.lit(1.0)))
    return F.when(pay.rlike(pattern), value)


def salary_pay_amounts(salaries: DataFrame) -> DataFrame:
    """Per job title across companies: rows, companies and median yearly total, base and additional pay."""
    rows = salaries.filter(F.col("job_title").isNotNull()).dropDuplicates(["page_id", "pos"]).select(
        "employer_code", F.trim("job_title").alias("job_title"),
        yearly_usd(F.col("total_pay")).alias("total_usd"),
        yearly_usd(F.col("base")).alias("base_usd"),
        yearly_usd(F.col("additional")).alias("additional_usd"))
    return rows.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employer_code").alias("companies"),
        F.count("total_usd").alias("priced_rows"),
        F.percentile_approx("total_usd", 0.5, 10000).alias("median_total_usd"),
        F.percentile_approx("base_usd", 0.5, 10000).alias("median_base_usd"),
        F.percentile_approx("additional_usd", 0.5, 10000).alias("median_additional_usd"))


def benefit_ratings_by_status(benefits: DataFrame) -> DataFrame:
    """Newest benefits rating and rating count per company and employment status."""
    rows = benefits.filter(F.col("employment_status").isNotNull())
    best = F.max(F.struct(F.col("fetched_at"), F.col("page_id"), F.col("rating"), F.col("number_of_ratings")))
    newest = rows.groupBy("employer_code", "employment_status").agg(best.alias("_b"))
    count = F.regexp_replace(F.regexp_extract(F.col("_b.number_of_ratings"), r"^\s*([0-9][0-9,]*)", 1), ",", "")
    return newest.select(
        "employer_code", "employment_status",
        _as_double(F.col("_b.rating")).alias("rating"),
        count.try_cast("bigint").alias("number_of_ratings"))


def diversity_gap(diversity: DataFrame) -> DataFrame:
    """Highest and lowest dialog rating per company, and the gap between them."""
    rated = diversity.withColumn("_r", _as_double(F.col("overall_rating"))).filter(F.col("_r").isNotNull())
    grouped = rated.groupBy("employer_code").agg(
        F.count(F.lit(1)).alias("dialogs"), F.max("_r").alias("max_rating"), F.min("_r").alias("min_rating"))
    return grouped.withColumn("gap", F.col("max_rating") - F.col("min_rating"))


def approx_reviews_per_company(reviews_with_url: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct review cards (URL path and position) per company.

    HyperLogLog++ with relative standard deviation ``rsd`` (default 2%, so 95% of
    companies fall within about 4% of the exact count) merges per-task sketches.
    """
    keyed = reviews_with_url.select(
        "employer_code", F.concat_ws("#", path_of(F.col("url")), F.col("pos").cast("string")).alias("_card"))
    return keyed.groupBy("employer_code").agg(F.approx_count_distinct("_card", rsd).alias("approx_cards"))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of pro-text length (code points) per company."""
    lengths = reviews.filter(F.col("pro").isNotNull()).select("employer_code", F.char_length("pro").alias("_len"))
    q = F.percentile_approx("_len", F.array(F.lit(0.5), F.lit(0.99)), accuracy)
    return lengths.groupBy("employer_code").agg(q.alias("_q")).select(
        "employer_code", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p99"))


# Card dates as the site prints them, such as "Jan 5, 2026".
CARD_DATE_FORMAT = "MMM d, yyyy"


def review_volume_by_month(reviews: DataFrame) -> DataFrame:
    """Reviews per company and calendar month, newest capture of each review page only.

    ``month`` is the first day of the month of the card date; cards whose date text
    does not read as a date are kept under a NULL month, so the counts add up to the
    company's cards. ``mean_rating`` averages the card ratings that read as numbers.
    """
    day = F.try_to_date(F.trim(F.col("date")), CARD_DATE_FORMAT)
    monthly = reviews.select("employer_code", F.trunc(day, "month").alias("month"),
                             _as_double(F.col("rating")).alias("_r"))
    return monthly.groupBy("employer_code", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("_r").alias("mean_rating"))


def review_ratings_by_location(reviews: DataFrame) -> DataFrame:
    """Review cards and mean card rating per company and reviewer location.

    Pass the newest capture of each review page. Cards without a location are
    kept under a NULL location so the counts add up to the company's cards.
    """
    return reviews.groupBy("employer_code", "location").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(_as_double(F.col("rating"))).alias("mean_rating"))


def industry_rating_summary(profiles: DataFrame, overall: DataFrame) -> DataFrame:
    """Published overall ratings per industry and headquarters country.

    ``profiles`` holds typed catalog profiles with their employer code; a company
    counts once per (industry, country) it is listed under. The rating is that of the
    company's newest first review page. Companies without a typed industry or a
    published rating are left out.
    """
    companies = profiles.filter(F.col("industry").isNotNull() & F.col("employer_code").isNotNull()).select(
        "employer_code", "industry", "hq_country").distinct()
    rated = companies.join(newest_overall_ratings(overall).filter(F.col("published").isNotNull()), "employer_code")
    return rated.groupBy("industry", "hq_country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("published").alias("mean_rating"),
        F.min("published").alias("min_rating"),
        F.max("published").alias("max_rating"))


def benefit_rating_spread(ratings_by_status: DataFrame) -> DataFrame:
    """Per company: how far its newest benefit ratings differ across employment statuses.

    Takes ``benefit_ratings_by_status`` rows; statuses without a readable rating are
    counted in ``statuses`` but not in the rating figures.
    """
    return ratings_by_status.groupBy("employer_code").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count("rating").alias("rated_statuses"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        (F.max("rating") - F.min("rating")).alias("spread"))


def extraction_completeness(declared: DataFrame, rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Per company and paged section: declared total, extracted rows and their ratio.

    ``declared`` holds one total per (employer_code, section), ``rows`` the extracted
    rows of each section (page_id, employer_code, section) and ``latest`` the newest
    capture of each page URL; only rows of those captures count, so recaptures do not
    inflate the figure. ``completeness`` is NULL when no total was declared.
    """
    current = rows.join(latest.select("page_id"), "page_id", "left_semi")
    extracted = current.groupBy("employer_code", "section").agg(F.count(F.lit(1)).alias("extracted_rows"))
    joined = declared.join(extracted, ["employer_code", "section"], "full")
    return joined.select(
        "employer_code", "section", F.col("total").alias("declared_total"),
        F.coalesce(F.col("extracted_rows"), F.lit(0)).alias("extracted_rows"),
        F.when(F.col("total") > 0, F.coalesce(F.col("extracted_rows"), F.lit(0)) / F.col("total"))
        .cast("double").alias("completeness"))


SCORECARD_ENTITIES = ("reviews", "salaries", "interviews", "benefits", "diversity")


def company_scorecard(companies: DataFrame, entity_rows: dict[str, DataFrame], overall: DataFrame) -> DataFrame:
    """One row per catalog company: its published rating and how many records each entity holds.

    ``entity_rows`` maps an entity name to its extracted rows (any columns, with
    ``employer_code``). The rows of all entities are tagged and counted in one keyed
    aggregation, which Spark combines map-side, so a company owning a large share of
    the records costs one partial row per task. Companies with no records keep zero
    counts; records of codes outside the catalog are not reported.
    """
    tagged = None
    for name in SCORECARD_ENTITIES:
        part = entity_rows[name].select("employer_code", F.lit(name).alias("_entity"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("employer_code").agg(
        *[F.count_if(F.col("_entity") == name).alias(f"{name}_records") for name in SCORECARD_ENTITIES])
    published = newest_overall_ratings(overall)
    joined = companies.join(published, "employer_code", "left").join(counts, "employer_code", "left")
    return joined.select(
        "employer_code", "slug", "published",
        *[F.coalesce(F.col(f"{name}_records"), F.lit(0)).alias(f"{name}_records") for name in SCORECARD_ENTITIES])


# Reference SQL (DuckDB) for latest_capture_per_url.
LATEST_CAPTURE_PER_URL_SQL = r"""
WITH s AS (
  SELECT DISTINCT page_id, url, fetched_at FROM snapshots WHERE fetch_error IS NULL AND html IS NOT NULL)
SELECT regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', '') AS path, page_id, fetched_at
FROM s
QUALIFY row_number() OVER (PARTITION BY regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', '')
                           ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
"""
