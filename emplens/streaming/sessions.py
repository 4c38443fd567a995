"""Crawl sessions and stalled companies, kept current from streams whose rows may come late or twice.

Time is cut into cells as long as the pause (or patience) that matters. Of each cell the stream keeps the
first and last capture and a few counts. These merge in any order, so late captures of any age count, and
state is bounded by cells, not captures. Each batch's changed cells are written to a change log, and
sessions and stalled claims are derived from it: a late capture that joins two sessions, or shows that a company was not left alone, corrects what was read before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emplens.operators.catalog import extract_employer_keys
from emplens.operators.routing import with_route
from emplens.streaming.captures import read_capture_stream, stream_writer
from emplens.streaming.change_log import ChangeLog
from emplens.streaming.status import UPDATE_SCHEMA

PAUSE_SECONDS = 600
PATIENCE_SECONDS = 3600
_CELL = ["first", "last", "pages", "failed"]


def _cell(at: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(at.cast("timestamp")) / seconds)


def _later(at: Column, seconds: int) -> Column:
    return at + F.make_dt_interval(secs=F.lit(seconds))


def activity_cells(captures: DataFrame, by: str, seconds: int) -> DataFrame:
    """First and last capture, pages and failed ones per ``by`` column and cell of time; each ``page_id`` counts once."""
    narrow = with_route(captures).where("fetched_at is not null").select(
        "page_id", by, "fetched_at", (F.col("fetch_error").isNotNull() | F.col("html").isNull()).alias("failed")).dropDuplicates(["page_id"])
    return narrow.groupBy(by, _cell(F.col("fetched_at"), seconds).alias("cell")).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count("*").alias("pages"), F.count_if("failed").alias("failed"))


def _cell_log(sink: str, by: str) -> ChangeLog:
    return ChangeLog(sink.rstrip("/"), (by, "cell"))


def _claim_log(sink: str) -> ChangeLog:
    return ChangeLog(sink.rstrip("/"), ("seq",), ("ts", "id"))


def start_activity_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, by: str = "run_id", seconds: int = PAUSE_SECONDS,
                          available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep activity cells current from arriving captures; each batch's changed cells go to ``sink/batch_id=<n>``.

    Sessions need cells by ``run_id`` as long as the pause, stalled claims cells by ``employer_code`` as long as the patience.
    """
    cells = activity_cells(read_capture_stream(spark, source, max_files_per_trigger), by, seconds)

    return stream_writer(cells, checkpoint, available_now, processing_time).outputMode("update").foreachBatch(_cell_log(sink, by).write).start()


def _current_cells(spark: SparkSession, sink: str, by: str) -> DataFrame:
    return _cell_log(sink, by).read(spark).select(by, "cell", *_CELL)


def read_crawl_sessions(spark: SparkSession, sink: str, seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Sessions of each run, separated by pauses of ``seconds`` or more: start, end, pages and failed pages.

    Captures of one cell are less than a pause apart, so only neighbouring cells are compared.
    """
    in_time = Window.partitionBy("run_id").orderBy("cell")
    pause = F.coalesce(F.col("first") >= _later(F.lag("last").over(in_time), seconds), F.lit(True))
    numbered = _current_cells(spark, sink, "run_id").withColumn("pause", pause.cast("int")).withColumn("session", F.sum("pause").over(in_time))
    return numbered.groupBy("run_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("pages").alias("pages"), F.sum("failed").alias("failed")).drop("session")


def start_claim_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the claims among arriving status updates, and the time of the newest update, in ``sink/batch_id=<n>``."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("ts").alias("ts")).select(F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("id"), "ts")
        _claim_log(sink).write(batch.where("status = 1").select("seq", "id", "ts").unionByName(newest), batch_id)

    return stream_writer(reader.parquet(source), checkpoint, available_now, processing_time).foreachBatch(write_batch).start()


def read_stalled_claims(spark: SparkSession, claims: str, activity: str, work: DataFrame, seconds: int = PATIENCE_SECONDS) -> DataFrame:
    """Claims of companies in ``work`` without a capture of the company within ``seconds``, each once.

    A claim is judged once something later than its time is known. ``activity`` holds cells by ``employer_code`` of this length.
    """
    cells, logged = _current_cells(spark, activity, "employer_code"), _claim_log(claims).read(spark)
    now = cells.agg(F.max("last").alias("at")).unionByName(logged.agg(F.max("ts").alias("at"))).agg(F.max("at").alias("now"))
    codes = extract_employer_keys(work, keep_unmatched=True).select("id", "employer_code")
    made = logged.where("seq is not null").select("seq", "id", "ts").join(codes, "id").where(
        _later(F.col("ts"), seconds) < now.scalar())
    # The time of patience covers the end of the claim's cell and the start of the next one.
    looked = made.withColumn("cell", F.explode(F.array(_cell(F.col("ts"), seconds), _cell(F.col("ts"), seconds) + 1)))
    seen = looked.join(cells, ["employer_code", "cell"]).where(
        F.when(F.col("cell") == _cell(F.col("ts"), seconds), F.col("last") >= F.col("ts")).otherwise(F.col("first") <= _later(F.col("ts"), seconds)))
    return made.join(seen.select("seq"), "seq", "left_anti").select("seq", "id", "employer_code", F.col("ts").alias("claimed_at"))
