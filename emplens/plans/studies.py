"""Jobs that look into how crawls went, and into what reviewers write and change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.operators import analytics as A
from emplens.operators import catalog as C
from emplens.operators import extract as X
from emplens.operators import history as H
from emplens.operators import review_changes as R
from emplens.operators import status as S
from emplens.operators import timelines as T
from emplens.operators.language import company_languages, with_language
from emplens.operators.names import misspelled_names
from emplens.session import new_work_dir, read_table, staged
from emplens.sources.snapshots import read_snapshots


def _captures(spark: SparkSession, root: str, table: str = "snapshots") -> DataFrame:
    return read_snapshots(spark, f"{root.rstrip('/')}/{table}.parquet")


def _newest_cards(spark: SparkSession, root: str) -> DataFrame:
    """The review cards of the newest capture of each page, all languages included."""
    pages = A.newest_pages(X.review_pages(_captures(spark, root, "review_captures"))).where("page.parse_error is null")
    return pages.select("page_id", "employer_code", F.posexplode("page.cards").alias("pos", "card")).select("page_id", "employer_code", "pos", "card.*")


def company_review_language(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the share of its newest review cards written in each language, learned from the labelled ``documents``."""
    cards = staged(_newest_cards(spark, root).select("page_id", "pos", "employer_code", F.concat_ws(" ", "title", "pro", "con").alias("text")), "cards")
    languages = with_language(cards, read_table(spark, root, "documents"), ["page_id", "pos", "employer_code"], F.col("text"))
    return company_languages(languages)


def edited_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews changed or taken down after a crawl had captured them, with old and new text."""
    pages = X.review_pages(_captures(spark, root, "review_captures"))
    return R.edited_reviews(staged(R.review_sightings(pages), "sightings"))


def rating_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the periods between lasting shifts in its reviewers' ratings."""
    return R.rating_change_points(_newest_cards(spark, root))


def status_at_capture(spark: SparkSession, root: str) -> DataFrame:
    """Each captured company page with the work status its company had at that moment."""
    return T.status_at_capture(T.company_captures(_captures(spark, root)), read_table(spark, root, "work_status"), read_table(spark, root, "status_updates"))


def match_misspelled_names(spark: SparkSession, root: str) -> DataFrame:
    """Catalog companies whose name differs from an index name by a slip of spelling only."""
    return misspelled_names(C.clean_names(read_table(spark, root, "constituents")), read_table(spark, root, "catalog"))


def overlapping_runs(spark: SparkSession, root: str) -> DataFrame:
    """Companies that two crawl runs captured at the same time."""
    return T.overlapping_runs(T.company_captures(_captures(spark, root)))


def runs_to_completion(spark: SparkSession, root: str) -> DataFrame:
    """The share of companies still incomplete after each further crawl run."""
    snapshots = _captures(spark, root)
    statuses = S.company_status(S.section_outcomes(S.classify_page_outcomes(snapshots)))
    return T.runs_to_completion(H.company_status_history(statuses, S.run_summary(snapshots)))


def pages_shared_by_runs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """How many pages each crawl run captured again from the run before, estimated from one small summary per run.

    The summaries are written to ``target`` and stay usable without the captures.
    """
    out = target.rstrip("/") if target else new_work_dir(spark, "run-pages")
    T.run_page_summaries(_captures(spark, root)).write.mode("overwrite").parquet(out)
    return T.pages_shared_by_runs(spark.read.parquet(out))
