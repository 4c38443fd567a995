"""Reading captured pages with a declared schema, and the redelivery/quarantine cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from emplens.session import staged

SNAPSHOT_SCHEMA = StructType([
    StructField("page_id", LongType(), True),
    StructField("url", StringType(), True),
    StructField("html", StringType(), True),
    StructField("run_id", StringType(), True),
    StructField("fetched_at", TimestampNTZType(), True),
    StructField("fetch_error", StringType(), True),
    StructField("query_name", StringType(), True),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

ABSOLUTE_HTTP_URL = r"(?i)^https?://[^/?#\s]+"


def conform_snapshots(df: DataFrame) -> DataFrame:
    """Cast present columns to the declared types and add absent optional ones as NULL."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in SNAPSHOT_SCHEMA.fields
    ])


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan captured pages from Parquet or JSON lines with the declared schema.

    Column pruning still applies: a job that never touches ``html`` never reads it.
    """
    if fmt == "json":
        return spark.read.schema(SNAPSHOT_SCHEMA).json(path)
    return conform_snapshots(spark.read.format(fmt).load(path))


def snapshot_problem(df: DataFrame):
    """Why a capture is malformed, or NULL when it is valid."""
    return (
        F.when(F.col("page_id").isNull(), F.lit("missing_page_id"))
        .when(F.col("url").isNull() | (F.length("url") == 0), F.lit("missing_url"))
        .when(~F.col("url").rlike(ABSOLUTE_HTTP_URL), F.lit("not_absolute_http_url"))
        .when(F.col("html").isNull() & F.col("fetch_error").isNull(), F.lit("no_html_and_no_error"))
    )


def load_page_snapshots(snapshots: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """One row per page_id, valid captures only; invalid ones go to a quarantine table.

    Redelivered captures share a page_id and are identical, so any copy may be kept. Repeated ids are
    found first, from the ids alone; only their pages are shuffled.
    """
    checked = conform_snapshots(snapshots).withColumn("problem", snapshot_problem(snapshots))
    if quarantine_path is not None:
        (checked.filter(F.col("problem").isNotNull())
         .distinct()
         .write.mode("overwrite").parquet(quarantine_path))
    valid = checked.filter(F.col("problem").isNull()).drop("problem")
    repeated = staged(valid.groupBy("page_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("page_id"), "repeated-pages")
    if repeated.isEmpty():
        return valid
    copies = valid.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"])
    return valid.join(repeated, "page_id", "left_anti").unionByName(copies)


# Reference SQL (DuckDB) for load_page_snapshots: valid captures, one per page_id.
VALID_SNAPSHOTS_SQL = r"""
SELECT DISTINCT page_id, url, html, run_id, fetched_at, fetch_error, query_name
FROM snapshots
WHERE page_id IS NOT NULL AND url IS NOT NULL AND length(url) > 0
  AND regexp_matches(url, '(?i)^https?://[^/?#\s]+')
  AND (html IS NOT NULL OR fetch_error IS NOT NULL)
"""
