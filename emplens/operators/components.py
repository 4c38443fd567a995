"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emplens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a``, ``b``) is connected with.

    Returns ``node`` and ``component`` for every node that a link names; links with a null end
    are ignored. Each round hooks all neighbours of a node to the smallest one, first those
    larger than the node, then those smaller ("star" rounds, Kiveris et al. 2014), so the number
    of rounds grows with the logarithm of the longest chain. It ends when no link changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null")
    nodes_alone = ends.where("a = b").select(F.col("a").alias("node")).distinct().checkpoint()
    stars, last = ends.where("a > b").distinct().checkpoint(), None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            break
        last = mark
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        stars = (small.select("a", F.col("m").alias("b"))
                 .unionByName(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct().checkpoint())
    centres = stars.select(F.col("b").alias("node")).distinct()
    single = nodes_alone.join(stars, F.col("node") == F.col("a"), "left_anti").unionByName(centres).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        single.select("node", F.col("node").alias("component")))
