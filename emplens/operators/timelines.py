"""What held at a moment, what happened at the same time, and how long things took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emplens.operators.catalog import extract_employer_keys
from emplens.operators.routing import path_of, with_route

#: Bits of the size of a run's page summary: exact up to 2 ** 16 pages, within half a percent or so beyond.
SUMMARY_BITS = 16


def company_captures(snapshots: DataFrame) -> DataFrame:
    """Captures of company pages, failed ones included, each ``page_id`` once, without their bodies."""
    return with_route(snapshots.select("page_id", "url", "run_id", "fetched_at")).where("employer_code is not null").select(
        "page_id", "employer_code", path_of("url").alias("path"), "run_id", "fetched_at").distinct()


def status_at_capture(captures: DataFrame, work: DataFrame, updates: DataFrame, span: str = "hour") -> DataFrame:
    """The status that each captured company had at that moment, by its newest update until then.

    An as-of join that cuts time into spans (as ``date_trunc`` names them). A span carries its last status into the next
    ones, so a busy company is spread over as many tasks as it has spans. Updates at the moment of the capture
    count; of those at one moment, the one with the greatest ``seq``. Captures without a time have no status.
    """
    ids = extract_employer_keys(work).select("id", "employer_code")
    rows = captures.select("page_id", "employer_code", "fetched_at").join(ids, "employer_code").select(
        "id", "page_id", "employer_code", "fetched_at", F.col("fetched_at").alias("at"))
    changes = updates.where("ts is not null").join(ids.select("id"), "id", "left_semi").select(
        "id", F.col("ts").alias("at"), "seq", F.struct("ts", "seq", "status").alias("update")).distinct()
    both = rows.unionByName(changes, allowMissingColumns=True).withColumn("span", F.date_trunc(span, F.col("at").cast("timestamp")))

    last = both.groupBy("id", "span").agg(F.max("update").alias("last"))
    earlier = Window.partitionBy("id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("id", "span", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # Captures have no seq and come after the updates of their moment.
    so_far = Window.partitionBy("id", "span").orderBy("at", F.asc_nulls_last("seq"))
    within = both.withColumn("update", F.last("update", ignorenulls=True).over(so_far)).where("page_id is not null")
    found = within.join(carried, (within["id"] == carried["id"]) & within["span"].eqNullSafe(carried["span"]), "left").select(
        within["id"], "page_id", "employer_code", "fetched_at", F.when(F.col("at").isNotNull(), F.coalesce("update", "carried")).alias("update"))
    return found.select("page_id", "id", "employer_code", "fetched_at", "update.status", F.col("update.ts").alias("status_since"))


def overlapping_runs(captures: DataFrame) -> DataFrame:
    """Pairs of runs that worked on a company at the same time, with the pages of it that both captured at any time.

    Work on a company lasts from a run's first to its last capture of it. Times are cut into days, and runs are compared
    in the day in which the later of them begins, so each pair is found once.
    """
    captures = captures.where("run_id is not null and fetched_at is not null")
    spans = captures.groupBy("employer_code", "run_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    daily = spans.withColumn("day", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))))
    a, b = daily.alias("a"), daily.alias("b")
    begins, ends = F.greatest("a.first", "b.first"), F.least("a.last", "b.last")
    pairs = a.join(b, (F.col("a.employer_code") == F.col("b.employer_code")) & (F.col("a.day") == F.col("b.day")) & (F.col("a.run_id") < F.col("b.run_id"))).where(
        (begins <= ends) & (F.to_date(begins) == F.col("a.day"))).select(
        "a.employer_code", F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"), begins.alias("overlap_from"), ends.alias("overlap_to"))
    pages = captures.select("employer_code", "path", "run_id").distinct()
    keys = ["employer_code", "run_a", "run_b"]
    shared = (pairs.select(*keys).join(pages.withColumnRenamed("run_id", "run_a"), ["employer_code", "run_a"])
              .join(pages.withColumnRenamed("run_id", "run_b"), ["employer_code", "run_b", "path"])
              .groupBy(*keys).agg(F.count("*").alias("shared_pages")))
    return pairs.join(shared, keys, "left").withColumn("shared_pages", F.coalesce("shared_pages", F.lit(0)))


def runs_to_completion(history: DataFrame) -> DataFrame:
    """The share of companies still incomplete after each further run, from ``company_status_history``.

    Companies that were never completed count for as long as they were followed (a Kaplan-Meier estimate).
    """
    followed = history.where("employer_code is not null").groupBy("employer_code").agg(
        F.max("runs_needed").alias("needed"), F.max("run_no").alias("runs")).select(
        F.coalesce("needed", "runs").alias("run_no"), F.col("needed").isNotNull().cast("long").alias("completed"))
    left = followed.groupBy("run_no").agg(F.count("*").alias("leaving"), F.sum("completed").alias("completed"))
    numbers = left.agg(F.max("run_no").alias("most")).where("most is not null").select(F.explode(F.sequence(F.lit(1), "most")).alias("run_no"))
    # One row per number of runs, so the unpartitioned windows stay small.
    counted = numbers.join(left, "run_no", "left").na.fill(0).withColumn(
        "at_risk", F.sum("leaving").over(Window.orderBy(F.desc("run_no")).rowsBetween(Window.unboundedPreceding, 0)))
    stays = F.product(1 - F.col("completed") / F.col("at_risk")).over(Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, 0))
    return counted.select(F.col("run_no").cast("int").alias("run_no"), "at_risk", "completed", stays.alias("incomplete_share"))


def run_page_summaries(snapshots: DataFrame) -> DataFrame:
    """A summary of bounded size of the pages that each run captured, from which any two runs can be compared.

    Returns ``run_id``, ``first_at`` and the theta sketch ``summary``. Summaries of parts of a run can be merged.
    """
    return snapshots.groupBy("run_id").agg(
        F.min("fetched_at").alias("first_at"), F.theta_sketch_agg(path_of("url"), F.lit(SUMMARY_BITS)).alias("summary"))


def pages_shared_by_runs(summaries: DataFrame) -> DataFrame:
    """How many pages each run and the one before it have together, and how many both captured, from their summaries."""
    # One row per crawl run, so the unpartitioned window stays small.
    in_time = Window.orderBy(F.asc_nulls_last("first_at"), F.asc_nulls_last("run_id"))
    previous = summaries.select("run_id", "summary", F.row_number().over(in_time).alias("run_no"), F.lag("run_id").over(in_time).alias("previous_run_id"),
                                F.lag("summary").over(in_time).alias("previous")).where("run_no > 1")
    return previous.select("run_no", "run_id", "previous_run_id",
                           F.theta_sketch_estimate(F.theta_union("summary", "previous", F.lit(SUMMARY_BITS))).alias("pages"),
                           F.theta_sketch_estimate(F.theta_intersection("summary", "previous")).alias("shared"))
