"""File sources and sinks: catalog CSV shards, per-company entity CSV, link lists.

CSV is written with minimal quoting and doubled quotes, empty strings kept empty,
padding kept, and one header per part file. Reading takes columns by position with
an explicit schema, so header text never decides a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emplens.session import staged

CATALOG_SCHEMA = StructType([
    StructField("company_name", StringType(), True),
    StructField("url", StringType(), True),
    StructField("company_info", StringType(), True),
])
CATALOG_HEADERS = ["Company Name", "URL", "Company Info"]

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

# Column headers of each entity file, in the order the crawler wrote them.
ENTITY_HEADERS = {
    "reviews": [
        ("rating", "Rating"), ("title", "Title"), ("date", "Date"), ("employee", "Employee"),
        ("employee_details", "EmployeeDetails"), ("location", "Location"), ("recommend", "Recommend"),
        ("ceo_approval", "CEO Approval"), ("business_outlook", "Business Outlook"), ("pro", "Pro"),
        ("con", "Con"), ("rating_work_life_balance", "ratingWorkLifeBalance"),
        ("rating_culture_and_values", "ratingCultureAndValues"),
        ("rating_diversity_and_inclusion", "ratingDiversityAndInclusion"),
        ("rating_senior_leadership", "ratingSeniorLeadership"),
        ("rating_career_opportunities", "ratingCareerOpportunities"),
        ("rating_compensation_and_benefits", "ratingCompensationAndBenefits"),
    ],
    "salaries": [("job_title", "Job Title"), ("total_pay", "Total Pay"), ("base", "Base"), ("additional", "Additional")],
    "interviews": [("title", "Interview Title"), ("application", "Applicaton"), ("interview", "Interview"),
                   ("question", "Interview Question")],
    "benefits": [("employment_status", "Employment Status"), ("rating", "Rating"),
                 ("number_of_ratings", "Number of Ratings")],
    "diversity": [
        ("title", "Rating Title"), ("overall_rating", "Overall Rating"),
        ("recommend_to_friend", "Recommend to a Friend"), ("approve_of_ceo", "Approve of CEO"),
        ("positive_business_outlook", "Positive Business Outlook"),
        ("career_opportunities", "Career Opportunities"),
        ("compensation_and_benefits", "Compensation and Benefits"), ("culture_and_values", "Culture & Values"),
        ("diversity_and_inclusion", "Diversity & Inclusion"), ("senior_management", "Senior Management"),
        ("work_life_balance", "Work/Life Balance"),
    ],
}


def write_catalog_csv(catalog: DataFrame, path: str, shards: int = 6, mode: str = "overwrite") -> None:
    """Write the catalog as ``shards`` quoted CSV files, each with a header line."""
    renamed = catalog.select(*[F.col(c).alias(h) for c, h in zip(CATALOG_SCHEMA.names, CATALOG_HEADERS)])
    renamed.repartition(shards).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_catalog(spark: SparkSession, paths) -> DataFrame:
    """Read catalog CSV shards by position; headers and blank lines are skipped.

    Quoted fields may hold commas, quotes and newlines. Repeated records stay repeated
    and an empty field reads as NULL.
    """
    return spark.read.schema(CATALOG_SCHEMA).options(**CSV_READ_OPTIONS).csv(paths)


def write_catalog_output(catalog: DataFrame, path: str) -> DataFrame:
    """Overwrite the catalog output with the rows whose URL is non-empty; return them."""
    kept = catalog.filter(F.col("url").isNotNull() & (F.length("url") > 0)).select(*CATALOG_SCHEMA.names)
    kept.write.mode("overwrite").parquet(path)
    return kept.sparkSession.read.parquet(path)


def write_company_links(links: DataFrame, path: str) -> DataFrame:
    """Overwrite the company link list, every link with status ``Unscraped``; return it."""
    out = links.withColumn("status", F.lit("Unscraped"))
    out.write.mode("overwrite").parquet(path)
    return out.sparkSession.read.parquet(path)


def _spread_by_size(records: DataFrame, rows_per_file: int) -> DataFrame:
    """Add ``_spread``: each slug's rows hashed into ceil(rows / rows_per_file) buckets.

    A company with few rows stays in one bucket (one file); a company holding a large
    share of all rows gets as many buckets, and so as many parallel writers, as its
    size needs. The per-slug counts are a small keyed aggregate joined back on slug.
    """
    counts = records.groupBy("slug").agg(F.count(F.lit(1)).alias("_rows"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))).cast("long")
    key = F.xxhash64("page_id", *(["pos"] if "pos" in records.columns else []))
    return records.join(counts, "slug").withColumn("_spread", F.pmod(key, buckets)).drop("_rows")


def write_entity_csv(records: DataFrame, entity: str, root: str, mode: str = "append",
                     rows_per_file: int = 1_000_000) -> str:
    """Append an entity's records as CSV under ``root/entity/slug=<slug>/``.

    Each company's rows are spread over writers in proportion to its size (see
    ``_spread_by_size``), and no file grows past ``rows_per_file`` rows. ``records``
    is read twice (counts, then rows), so pass rows from materialized pages.
    """
    headers = ENTITY_HEADERS[entity]
    path = f"{root.rstrip('/')}/{entity}"
    spread = _spread_by_size(records, rows_per_file)
    out = spread.select("slug", "_spread", *[F.col(c).cast("string").alias(h) for c, h in headers])
    (out.repartition("slug", "_spread").drop("_spread")
     .write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", str(rows_per_file))
     .partitionBy("slug").csv(path))
    return path


def write_entities(records: DataFrame, entity: str, root: str, fmt: str = "csv", mode: str = "append") -> str:
    """Append an entity's records under ``root/entity/slug=<slug>/`` as CSV or Parquet.

    CSV keeps the crawler's column headers (see ``write_entity_csv``); Parquet keeps
    every column of the records, typed, spread over writers the same way.
    """
    if fmt == "csv":
        return write_entity_csv(records, entity, root, mode=mode)
    if fmt != "parquet":
        raise ValueError(f"unsupported entity format: {fmt}")
    path = f"{root.rstrip('/')}/{entity}"
    (_spread_by_size(records, 1_000_000).repartition("slug", "_spread").drop("_spread")
     .write.mode(mode).partitionBy("slug").parquet(path))
    return path


def read_entity_csv(spark: SparkSession, entity: str, root: str) -> DataFrame:
    """Read back one entity's CSV folders; ``slug`` comes from the folder names."""
    headers = ENTITY_HEADERS[entity]
    # Declaring the partition column keeps slugs as text (no numeric type inference).
    schema = StructType([StructField(h, StringType(), True) for _, h in headers]
                        + [StructField("slug", StringType(), True)])
    path = f"{root.rstrip('/')}/{entity}"
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def entity_digest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per slug: how many rows there are and a sum of their hashes, which any changed value alters.

    CSV can't tell NULL from an empty string, so they count as equal.
    """
    values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in columns]
    return rows.groupBy("slug").agg(F.count(F.lit(1)).alias("records"),
                                    F.sum(F.xxhash64(*values).cast("decimal(28,0)")).alias("digest"))


def export_entity_csv(records: DataFrame, entity: str, root: str) -> DataFrame:
    """Append records as CSV per slug and return ``slug`` and ``records`` of what the files now hold.

    The files are read back and compared with what they held before plus ``records``; a difference
    in any slug raises ``RuntimeError``.
    """
    spark = records.sparkSession
    headers = ENTITY_HEADERS[entity]
    expected = entity_digest(records, [c for c, _ in headers])
    if path_exists(spark, f"{root.rstrip('/')}/{entity}"):
        before = entity_digest(read_entity_csv(spark, entity, root), [h for _, h in headers])
        expected = expected.unionByName(before)
    expected = staged(expected, "export-digest").groupBy("slug").agg(
        F.sum("records").alias("records"), F.sum("digest").alias("digest"))
    write_entity_csv(records, entity, root)
    written = entity_digest(read_entity_csv(spark, entity, root), [h for _, h in headers])
    theirs = written.select(F.col("slug").alias("_slug"), F.col("records").alias("_records"), F.col("digest").alias("_digest"))
    different = expected.join(theirs, F.col("slug").eqNullSafe(F.col("_slug")), "full").where(
        ~(F.col("records").eqNullSafe(F.col("_records")) & F.col("digest").eqNullSafe(F.col("_digest")))).take(5)
    if different:
        raise RuntimeError(f"{entity} files differ from the exported rows, for example in {[r['slug'] for r in different]}")
    return written.select("slug", "records")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def numbered_folders(spark: SparkSession, folder: str, name: str, committed: bool = False) -> dict[int, str]:
    """Folders ``<name>=<number>`` in ``folder`` by number; ``committed``: only those that a job finished writing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    numbers = {p: p.getName().removeprefix(f"{name}=") for p in found if p.getName().startswith(f"{name}=")}
    return {int(n): f"{folder.rstrip('/')}/{p.getName()}" for p, n in numbers.items()
            if n.isdigit() and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))}


# Reference SQL (DuckDB) for the catalog sinks and the CSV round trip.
NONEMPTY_URL_CATALOG_SQL = r"""
SELECT company_name, url, company_info FROM catalog WHERE url IS NOT NULL AND length(url) > 0
"""

CATALOG_CSV_ROWS_SQL = r"""
SELECT nullif(company_name, '') AS company_name, nullif(url, '') AS url, nullif(company_info, '') AS company_info
FROM catalog
"""
