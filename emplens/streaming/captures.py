"""Structured Streaming jobs over arriving page captures.

The batch extraction runs unchanged on each micro-batch. Redelivered captures are
dropped with streaming deduplication on ``page_id``, whose state holds only the keys.
No watermark is set on ``fetched_at``: captures can arrive days late and must still
count. Progress lives in the checkpoint, so a stopped job resumes where it left off
without losing or repeating rows.

Entity tables and aggregates are written with ``foreachBatch`` into one folder per
batch id (overwritten on replay), which makes every batch write idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emplens.functions.arrow_pass import parse_pages
from emplens.operators import extract as X
from emplens.operators import status as S
from emplens.operators.routing import with_route
from emplens.sources.snapshots import SNAPSHOT_SCHEMA
from emplens.streaming.change_log import ChangeLog

STREAM_REVIEW_COLUMNS = ["page_id", "employer_code", "slug", "page_no", "pos", "rating", "title", "recommend", "pro", "con"]
STREAM_ENTITIES = ("salaries", "interviews", "benefits")


def read_capture_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured pages arriving as Parquet files in ``source``, with the declared schema."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_writer(df: DataFrame, checkpoint: str, available_now: bool, processing_time: str | None):
    """A stream writer with its checkpoint and trigger: run what is there and stop, or run on a timer."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def review_record_stream(captures: DataFrame) -> DataFrame:
    """Review records of arriving captures, each page once (crawler behaviour)."""
    pages = X.parsed_pages(captures, "reviews", dedupe=False).dropDuplicates(["page_id"])
    return X.review_rows(pages).select(*STREAM_REVIEW_COLUMNS)


def start_review_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append review records to a Parquet file table as captures arrive."""
    rows = review_record_stream(read_capture_stream(spark, source, max_files_per_trigger))
    return (stream_writer(rows, checkpoint, available_now, processing_time)
            .format("parquet").option("path", output).outputMode("append").start())


def entity_rows(parsed: DataFrame) -> dict[str, DataFrame]:
    """Salaries, interviews and benefits rows (crawler mode) from pages parsed with the all-sections pass."""
    benefits = X.section_view(parsed, "benefits").withColumn("employment_status", X.employment_status_of(F.col("url")))
    return {
        "salaries": X.salary_rows(X.section_view(parsed, "salaries")).select(*X.SALARY_COLUMNS),
        "interviews": X.interview_rows(X.section_view(parsed, "interviews")).select(*X.INTERVIEW_COLUMNS),
        "benefits": X.benefit_rows(benefits).select(*X.BENEFIT_COLUMNS),
    }


def start_entity_tables_stream(spark: SparkSession, source: str, output_root: str, checkpoint: str,
                               available_now: bool = True, processing_time: str | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route arriving captures and append salaries, interviews and benefits rows, each to its own table.

    Captures of the three sections are parsed as they arrive and redelivered pages are
    dropped after parsing, so page bodies never cross the deduplication shuffle. Each
    micro-batch of parsed pages is cached once and every entity is cut from it; each
    table gets ``batch_id=<n>`` folders, rewritten whole if a batch is replayed.
    """
    captures = read_capture_stream(spark, source, max_files_per_trigger)
    routed = with_route(captures.select("page_id", "url", "html", "run_id", "fetched_at", "fetch_error"))
    routed = routed.filter(F.col("section").isin(*STREAM_ENTITIES) & F.col("fetch_error").isNull()
                           & F.col("html").isNotNull())
    parsed = parse_pages(routed, "any", arg_col="section").dropDuplicates(["page_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for entity, rows in entity_rows(batch).items():
                rows.write.mode("overwrite").parquet(f"{output_root.rstrip('/')}/{entity}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return stream_writer(parsed, checkpoint, available_now, processing_time).foreachBatch(write_batch).start()


def read_entity_table(spark: SparkSession, output_root: str, entity: str) -> DataFrame:
    """All rows an entity stream has written, over every batch."""
    return spark.read.parquet(f"{output_root.rstrip('/')}/{entity}").drop("batch_id")


def run_progress_stream(captures: DataFrame) -> DataFrame:
    """Per-run running counts from arriving captures; only key, time and a flag are kept."""
    flags = captures.select(
        "page_id", "run_id", "fetched_at",
        (F.col("fetch_error").isNotNull() | F.col("html").isNull()).alias("failed"),
    ).dropDuplicates(["page_id"])
    return flags.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("failed").alias("failed"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"))


def _progress_log(sink: str) -> ChangeLog:
    return ChangeLog(sink.rstrip("/"), ("run_id",))


def start_run_progress_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              available_now: bool = True, processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-run progress; each batch's changed runs go to ``sink/batch_id=<n>``."""
    progress = run_progress_stream(read_capture_stream(spark, source, max_files_per_trigger))

    return (stream_writer(progress, checkpoint, available_now, processing_time)
            .outputMode("update").foreachBatch(_progress_log(sink).write).start())


def read_run_progress(spark: SparkSession, sink: str) -> DataFrame:
    """Current progress per run: the row each run last emitted."""
    out = _progress_log(sink).read(spark).select("run_id", "pages", "failed", "first_at", "last_at")
    return out.withColumn("elapsed_seconds", S.elapsed_seconds(F.col("first_at"), F.col("last_at")))
