"""Current company status from a stream of status updates.

State is one row per company id (the greatest ``(ts, seq)`` seen so far), so no
watermark is needed and a late, older update can never replace a newer one. The
job runs in update mode and appends each batch's changed rows to a change log;
reading the log resolves each id by the same ``(ts, seq)`` order, so the result does
not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from emplens.streaming.change_log import ChangeLog

UPDATE_SCHEMA = StructType([
    StructField("id", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("ts", TimestampNTZType(), True),
    StructField("seq", LongType(), True),
])


def current_status(updates: DataFrame) -> DataFrame:
    """Per id, the update with the greatest (ts, seq); works on a table or a stream."""
    best = F.max(F.struct(F.col("ts"), F.col("seq"), F.col("status")))
    return updates.groupBy("id").agg(best.alias("_b")).select(
        "id", F.col("_b.status").alias("status"), F.col("_b.ts").alias("ts"), F.col("_b.seq").alias("seq"))


def _log(sink: str) -> ChangeLog:
    return ChangeLog(sink.rstrip("/"), ("id",), ("ts", "seq", "status"))


def start_status_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each company's current status from arriving updates, writing changed rows per batch."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    latest = current_status(reader.parquet(source))

    writer = latest.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.foreachBatch(_log(sink).write).start()


def read_current_status(spark: SparkSession, sink: str) -> DataFrame:
    """One row per id with its newest status."""
    return _log(sink).read(spark).select("id", "status", "ts", "seq")
