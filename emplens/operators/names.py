"""Matching names that differ by a slip of spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLIPS = 2


def with_deletions(name: Column, slips: int = SLIPS) -> Column:
    """``name`` and all that is left of it when up to ``slips`` characters are deleted."""
    one_less = lambda text: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda at: F.concat(
        F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    shorter = result = F.array(name)
    for _ in range(slips):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, one_less)))
        result = F.concat(result, shorter)
    return F.array_distinct(result)


def misspelled_names(names: DataFrame, catalog: DataFrame, slips: int = SLIPS) -> DataFrame:
    """Pairs of a name and a catalog name (both ``company_name``) that 1 to ``slips`` inserted, deleted or replaced characters turn into each other.

    Names so close have a common rest once each has lost up to ``slips`` characters, so they are joined on these rests
    and only then compared. Names that the catalog has as they are take no part; repeated ones count once.
    """
    known = catalog.select(F.col("company_name").alias("catalog_name")).where("catalog_name is not null").distinct()
    open_names = names.select("company_name").where("company_name is not null").distinct().join(
        known, F.col("company_name") == F.col("catalog_name"), "left_anti")
    rests = lambda df, name: df.select(name, F.explode(F.transform(with_deletions(F.col(name), slips), lambda rest: F.xxhash64(rest))).alias("rest"))
    pairs = rests(open_names, "company_name").join(rests(known, "catalog_name"), "rest").select("company_name", "catalog_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("company_name", "catalog_name")).where(F.col("distance").between(1, slips))
