"""Round trip: render review pages from the orders table with Spark, extract them, and
compare with the rows DuckDB derives straight from the same table.

One page per customer, one card per order in order-key order. The page text is built
from order fields only for this test; the oracle never parses HTML.
"""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from emplens.functions import site
from emplens.operators import extract as X
from emplens.sources.snapshots import conform_snapshots

R = site.R
ICON = {
    "F": f'<svg><path d="{site.APPROVE_PATH}"></path></svg>',
    "O": f'<svg><path d="{site.DISAPPROVE_PATH}"></path></svg>',
    "P": '<svg><rect width="17.461"></rect></svg>',
}
NOT_APPLICABLE = '<svg><circle r="7.5"></circle></svg>'


def _escape(c):
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def _render(orders):
    o = F.col("o")
    title = F.concat(o["o_orderpriority"], F.lit(" & <co>"))
    card = F.concat(
        F.lit(f'<div class="{R}topReview"><span class="{R}overallRating"> '),
        (o["o_orderkey"] % 5 + 1).cast("string"),
        F.lit(f' </span><a class="{R}detailsLink {R}title">'), _escape(title),
        F.lit(f'</a><span class="{R}reviewDate">'), F.to_date(o["o_orderdate"]).cast("string"),
        F.lit(f'</span><div class="{R}iconContainer">'),
        F.when(o["o_orderstatus"] == "F", F.lit(ICON["F"])).when(o["o_orderstatus"] == "O", F.lit(ICON["O"]))
        .otherwise(F.lit(ICON["P"])),
        F.lit(NOT_APPLICABLE + '</div><span data-test="pros">order <b>'), o["o_orderkey"].cast("string"),
        F.lit("</b></span></div>"),
    )
    state = F.concat(
        F.lit('"reviews":['),
        F.array_join(F.transform(F.col("cards"), lambda c: F.concat(
            F.lit('{"ratingWorkLifeBalance":'), (c["o_orderkey"] % 6).cast("string"),
            F.lit(',"ratingCultureAndValues":'), (c["o_custkey"] % 5).cast("string"), F.lit("}"))), ","),
        F.lit("]"))
    per_customer = orders.groupBy("o_custkey").agg(
        F.sort_array(F.collect_list(F.struct("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate",
                                             "o_orderpriority"))).alias("cards"))
    rendered = per_customer.select(
        "o_custkey", F.posexplode("cards").alias("pos", "o"), "cards").select(
        "o_custkey", "pos", card.alias("card_html"), state.alias("state"))
    pages = rendered.groupBy("o_custkey", "state").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "card_html"))),
                                 lambda x: x["card_html"]), "").alias("body"))
    return conform_snapshots(pages.select(
        F.col("o_custkey").alias("page_id"),
        F.concat(F.lit("https://www.jobreviews.example/Reviews/Cust"), F.col("o_custkey").cast("string"),
                 F.lit("-Reviews-E"), F.col("o_custkey").cast("string"), F.lit("_P1.htm")).alias("url"),
        F.concat(F.lit("<html><head><script>window.appCache = {"), F.col("state"),
                 F.lit("};</script></head><body>"), F.col("body"), F.lit("</body></html>")).alias("html")))


EXPECTED_SQL = """
SELECT o_custkey AS page_id, 'E' || o_custkey AS employer_code, 'Cust' || o_custkey AS slug, 1 AS page_no,
       CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderkey) - 1 AS INTEGER) AS pos,
       CAST(o_orderkey % 5 + 1 AS VARCHAR) AS rating,
       o_orderpriority || ' & <co>' AS title,
       CAST(CAST(o_orderdate AS DATE) AS VARCHAR) AS date,
       CASE o_orderstatus WHEN 'F' THEN 'Approve' WHEN 'O' THEN 'Disapprove' ELSE 'No Opinion' END AS recommend,
       'N/A' AS ceo_approval,
       'order ' || o_orderkey AS pro,
       CAST(o_orderkey % 6 AS INTEGER) AS rating_work_life_balance,
       CAST(o_custkey % 5 AS INTEGER) AS rating_culture_and_values
FROM read_parquet('{path}')
"""


def test_rendered_orders_round_trip(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "orders.parquet")
    snaps = _render(spark.read.parquet(path))
    cols = ["page_id", "employer_code", "slug", "page_no", "pos", "rating", "title", "date", "recommend",
            "ceo_approval", "pro", "rating_work_life_balance", "rating_culture_and_values"]
    got = sorted(tuple(r) for r in X.extract_company_reviews(snaps).select(*cols).collect())
    expected = sorted(duckdb.sql(EXPECTED_SQL.replace("{path}", path)).fetchall())
    assert len(got) == len(expected) > 1000
    assert got == expected
