"""Reading the training-data tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.functions.arrow_pass import ship_package
from emplens.session import ensure_checkpoint_dir, read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return read_table(spark, root, "documents")


def kept(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the shared checkpoint folder, so lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_package(df: DataFrame) -> DataFrame:
    """``df``, once Python workers can import this package."""
    ship_package(df.sparkSession)
    return df


def most_frequent(counts: DataFrame, count: str, limit: int) -> DataFrame:
    """The rows of stored ``counts`` with the largest values of column ``count``, at most ``limit``.

    Rows with equal counts are taken all or not at all. Only the number of rows per count comes to the driver.
    """
    least, rows = None, 0
    for group in counts.groupBy(count).agg(F.count("*").alias("rows")).orderBy(F.desc(count)).toLocalIterator():
        rows += group["rows"]
        if rows > limit:
            break
        least = group[count]
    return counts.where(F.lit(False) if least is None else F.col(count) >= least)


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
