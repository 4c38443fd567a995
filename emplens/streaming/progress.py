"""Company crawl status kept current from the stream of page captures.

Each arriving capture is routed and parsed once (outcomes only, no record text);
per (run, company, section) the stream keeps a small aggregate: page and probe
counts, whether a probe failed, and whether the latest page capture succeeded. Those
rows merge partial results, so late captures of any age still count, and state is one
row per run, company and section. Each batch's changed rows are written to a change
log; reading the log takes each section's newest row and derives the company status
from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emplens.functions.arrow_pass import parse_pages
from emplens.operators import status as S
from emplens.operators.routing import with_route
from emplens.streaming.captures import read_capture_stream, stream_writer
from emplens.streaming.change_log import ChangeLog

SECTION_PROGRESS_COLUMNS = ["run_id", "employer_code", "section", "pages", "probes", "probe_failed", "last_ok", "last_at"]


def section_progress_stream(captures: DataFrame) -> DataFrame:
    """Section progress rows of arriving captures; redelivered captures count once.

    Pages are parsed before redelivered copies are dropped, so the deduplication
    shuffle moves outcome flags, not page bodies.
    """
    routed = with_route(captures.select("page_id", "url", "html", "run_id", "fetched_at", "fetch_error"))
    routed = routed.filter(F.col("section").isNotNull() & F.col("employer_code").isNotNull()).withColumn(
        "html", F.when(F.col("fetch_error").isNull(), F.col("html")))
    parsed = parse_pages(routed, "any_outcomes", arg_col="section").dropDuplicates(["page_id"])
    return S.section_progress(S.outcomes_from_parsed(parsed))


def _log(sink: str) -> ChangeLog:
    return ChangeLog(sink.rstrip("/"), ("run_id", "employer_code", "section"))


def start_progress_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep section progress current; each batch's changed rows go to ``sink/batch_id=<n>``."""
    progress = section_progress_stream(read_capture_stream(spark, source, max_files_per_trigger))

    return (stream_writer(progress, checkpoint, available_now, processing_time)
            .outputMode("update").foreachBatch(_log(sink).write).start())


def read_company_progress(spark: SparkSession, sink: str) -> DataFrame:
    """Current status per run and company from the newest row of each section."""
    sections = _log(sink).read(spark).select(*SECTION_PROGRESS_COLUMNS)
    return S.company_progress(sections).select("run_id", "employer_code", "status")
