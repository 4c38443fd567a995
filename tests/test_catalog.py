"""Catalog jobs on small hand-made tables, checked against hand results or brute force.

Company names, index labels, tickers and URLs here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from emplens.operators import catalog as C
from emplens.operators import extract as X
from emplens.plans import jobs

from . import pages as P

CATALOG = StructType([StructField(n, StringType(), True) for n in ("company_name", "url", "company_info")])
HOST = "https://www.jobreviews.example"


def overview(slug: str, code: str, host: str = HOST) -> str:
    return f"{host}/Overview/Working-at-{slug}-EI_I{code}.11,{11 + len(slug)}.htm"


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def test_normalize_constituents(spark):
    schema = StructType([StructField("seq", LongType()), StructField("label", StringType())])
    labels = spark.createDataFrame([
        (1, "Acme Inc. (NYSE:ACM)"), (2, "Bolt Corp. (NASDAQ:BLT))"), (3, "Cobalt Ltd. (LSE: CBL )"),
        (4, "No Exchange (DLT)"), (5, "Plain name"), (6, "Two (A) (NYSE:TW)"), (7, None),
        (8, "  Padded, Holdings (TSX:PAD)"), (9, "Émile Inc (EPA:EM)"),
    ], schema)
    got = sorted(tuple(r) for r in C.normalize_constituents(labels).collect())
    assert got == [
        (1, "Acme Inc", "ACM", None), (2, "Bolt Corp.", "BLT", None), (3, "Cobalt Ltd.", " CBL ", None),
        (4, "No Exchange", "DLT", None), (5, None, None, "split"), (6, None, None, "split"),
        (7, None, None, "split"), (8, "  Padded, Holdings", "PAD", None), (9, "Émile Inc", "EM", None),
    ]


def test_employer_keys_and_collisions(spark):
    cat = catalog_df(spark, [
        ("Acme", overview("Acme", "E1"), "x"), ("Acme", overview("Acme", "E1"), "x"),
        ("Acme ", overview("Acme", "E1"), "y"), ("Bolt", overview("Bolt", "E2"), None),
        ("Cobalt", "https://jobreviews.example/Overview/Working-at-Co-balt-EI_IE3.11,19.htm", None),
        ("Dud", "https://www.jobreviews.example/Search?q=dud", None), ("Empty", "", None), ("Null", None, None),
    ])
    keys = sorted((r["company_name"], r["slug"], r["employer_code"]) for r in C.extract_employer_keys(cat).collect())
    assert keys == [("Acme", "Acme", "E1"), ("Acme", "Acme", "E1"), ("Acme ", "Acme", "E1"),
                    ("Bolt", "Bolt", "E2"), ("Cobalt", "Co-balt", "E3")]
    collisions = [tuple(r) for r in C.catalog_collisions(cat).collect()]
    assert collisions == [("E1", 3, 2, "conflict")]


def test_overrides_replace_url_and_mark_profile(spark):
    cat = catalog_df(spark, [("Acme", "old", "info"), ("Acme ", "old2", "info2"), ("Bolt", "b", "i")])
    fixes = spark.createDataFrame([("Acme", "new"), ("Ghost", "g")], "company_name string, url string")
    got = sorted(tuple(r) for r in C.apply_catalog_overrides(cat, fixes).collect())
    assert got == [("Acme", "new", "Manually fixed"), ("Acme ", "old2", "info2"), ("Bolt", "b", "i")]


def test_typed_profiles_shapes(spark):
    cat = catalog_df(spark, [
        ("A", None, "acme.example; Springfield, US; 1,001 to 5,000 Employees; 12 Locations; "
                    "Type: Company - Public ( ACM ); Founded in 1901; Revenue: $500 million to $1 billion (USD); "
                    "Machinery, Tools & Parts"),
        ("B", None, "Lakeside, Canada; Unknown; Type: Company - Private; Revenue: Unknown / Non-Applicable"),
        ("C", None, "Oslo, Norway; 10000+ Employees; 1 Location; Type: Government; Revenue: $10+ billion (USD); Utilities"),
        ("D", None, "Manually fixed"),
        ("E", None, None),
        ("F", None, "Rio, Brazil; 51 to 200 Employees; Type: Contract; Revenue: $1 to $5 million (USD); Caf?? & Bars"),
    ])
    got = {r["company_name"]: r.asDict() for r in C.type_company_profiles(cat).collect()}
    a = got["A"]
    assert (a["website"], a["hq_city"], a["hq_country"]) == ("acme.example", "Springfield", "United States")
    assert (a["employees_min"], a["employees_max"], a["locations"]) == (1001, 5000, 12)
    assert (a["company_type"], a["ticker"], a["founded"]) == ("Company - Public", "ACM", 1901)
    assert (a["revenue_min_usd"], a["revenue_max_usd"]) == (500_000_000, 1_000_000_000)
    assert a["industry"] == "Machinery, Tools & Parts"
    b = got["B"]
    assert (b["website"], b["hq_city"], b["employees_min"], b["revenue_min_usd"], b["industry"]) == (
        None, "Lakeside", None, None, None)
    c = got["C"]
    assert (c["employees_min"], c["employees_max"], c["revenue_min_usd"], c["revenue_max_usd"]) == (
        10000, None, 10_000_000_000, None)
    assert all(v is None for k, v in got["D"].items() if k != "company_name")
    assert all(v is None for k, v in got["E"].items() if k != "company_name")
    f = got["F"]
    assert (f["revenue_min_usd"], f["revenue_max_usd"], f["industry"]) == (1_000_000, 5_000_000, "Caf?? & Bars")
    counts = sorted(tuple(r) for r in C.profile_country_counts(cat).collect())
    assert counts == [("Brazil", 1), ("Canada", 1), ("Norway", 1), ("United States", 1)]


def _components(edges):
    """Brute-force connected components: repeated merging of name sets that share a code."""
    groups = [{n} for n in sorted({n for n, _ in edges})]
    by_code = {}
    for n, c in edges:
        by_code.setdefault(c, set()).add(n)
    changed = True
    while changed:
        changed = False
        for names in by_code.values():
            hit = [g for g in groups if g & names]
            if len(hit) > 1:
                merged = set().union(*hit)
                groups = [g for g in groups if not (g & names)] + [merged]
                changed = True
    return {n: (min(g), len(g)) for g in groups for n in g}


def test_name_clusters_match_brute_force(spark):
    rnd = random.Random(7)
    names = [f"N{i:02d}" for i in range(40)]
    # A long chain (needs many propagation rounds) plus random links.
    edges = [(names[i], f"E{i}") for i in range(40)] + [(names[i + 1], f"E{i}") for i in range(0, 20)]
    names += [f"Q{i:03d}" for i in range(90)]
    edges += [(f"Q{i + k:03d}", f"E{1000 + i}") for i in range(89) for k in (0, 1)]
    edges += [(rnd.choice(names), f"E{rnd.randint(25, 60)}") for _ in range(25)]
    cat = catalog_df(spark, [(n, overview(n, c), None) for n, c in edges] + [("Lonely", "no url", None)])
    got = {r["company_name"]: (r["cluster_id"], r["size"]) for r in C.catalog_name_clusters(cat).collect()}
    assert got == _components(edges)


def test_shards_match_brute_force(spark):
    for n, shards in [(1, 6), (5, 6), (17, 6), (41, 6), (186, 6), (30, 4)]:
        rows = [(f"C{i % 13}", f"u{i}", None if i % 5 == 0 else f"i{i}") for i in range(n)]
        cat = catalog_df(spark, rows).repartition(3)
        got = sorted((r["company_name"], r["url"], r["company_info"], r["shard"]) for r in
                     C.shard_catalog(cat, shards).collect())
        key = sorted(rows, key=lambda r: tuple(("" if v is None else "\x01" + v) for v in r))
        size = max(1, n // shards)
        expected = sorted(r + (min(i // size + 1, shards),) for i, r in enumerate(key))
        assert got == expected, (n, shards)


def test_resolve_and_unresolved_split_names(spark):
    lookups = spark.createDataFrame([
        (1, "Acme", None, "u1", "info1"), (2, "Acme", None, "u0", "info0"),
        (3, "Bolt", None, None, None), (4, "Cobalt", None, "u3", "info3"),
    ], "page_id bigint, query_name string, fetched_at timestamp_ntz, url string, company_info string")
    names = spark.createDataFrame([(10, "Acme", "A"), (11, "Bolt", "B"), (12, "Cobalt", "C"), (13, "Dune", "D")],
                                  "seq bigint, company_name string, ticker string")
    resolved = sorted(tuple(r) for r in C.resolve_companies(names, lookups).collect())
    # Equal (NULL) times: the lowest page_id wins.
    assert resolved == [(10, "Acme", "u1", "info1", 1), (12, "Cobalt", "u3", "info3", 4)]
    limited = sorted(r["seq"] for r in C.resolve_companies(names, lookups, limit=1).collect())
    assert limited == [10]
    retry = sorted(tuple(r) for r in C.unresolved_companies(names, lookups).collect())
    assert retry == [(11, "Bolt", 1), (13, "Dune", 0)]


def test_rows_without_a_code_are_kept_on_request_and_get_no_urls(spark):
    cat = catalog_df(spark, [("Acme", overview("Acme", "E1"), None), ("Stored name", "https://x.example/Acme", None),
                             ("Null", None, None)])
    kept = sorted((r["company_name"], r["employer_code"]) for r in
                  C.extract_employer_keys(cat, keep_unmatched=True).collect())
    assert kept == [("Acme", "E1"), ("Null", None), ("Stored name", None)]
    starts = C.section_start_urls(cat).collect()
    assert {r["employer_code"] for r in starts} == {"E1"} and len(starts) == 5
    assert all("None" not in r["url"] for r in starts)


def test_attach_company_names_repeats_and_drops(spark):
    html = P.review_page([P.card(icons=[P.APPROVE])])
    snaps = P.snapshots(spark, [{"page_id": 1, "url": P.reviews_url(code="E1"), "html": html},
                                {"page_id": 2, "url": P.reviews_url(code="E2"), "html": html}])
    cat = catalog_df(spark, [("Acme", overview("Acme", "E1"), None), ("Acme ", overview("Acme", "E1"), None),
                             ("Other", overview("Other", "E3"), None)])
    got = sorted((r["page_id"], r["company_name"]) for r in C.attach_company(X.extract_company_reviews(snaps), cat).collect())
    assert got == [(1, "Acme"), (1, "Acme ")]


def test_build_company_catalog_job_writes_outputs(spark, tmp_path):
    details = ('<div class="employer-overview__employer-overview-module__employerDetails">'
               "<div>acme.example</div><div>Springfield, US</div></div>")
    url = overview("Acme-Tools", "E1")
    P.snapshots(spark, [
        {"page_id": 1, "url": url, "html": details, "query_name": "Acme Tools, Inc"},
        {"page_id": 2, "url": url, "html": None, "fetch_error": "timeout", "query_name": "Birch Corp."},
    ]).write.parquet(str(tmp_path / "snapshots.parquet"))
    spark.createDataFrame([(1, "Acme Tools, Inc. (XCH:ACM)"), (2, "Birch Corp. (BIR)"), (3, "Acme Tools, Inc. (XCH:ACM)"),
                           (4, "Dune")], "seq bigint, label string").write.parquet(str(tmp_path / "constituents.parquet"))
    built = sorted(tuple(r) for r in jobs.build_company_catalog(spark, str(tmp_path)).collect())
    assert built == [(1, "Acme Tools, Inc", url, "acme.example; Springfield, US"),
                     (3, "Acme Tools, Inc", url, "acme.example; Springfield, US")]
    retry = sorted(tuple(r) for r in jobs.unresolved_companies(spark, str(tmp_path)).collect())
    assert retry == [(2, "Birch Corp.", 1)]
    verdicts = {r["query_name"]: r["verdict"] for r in jobs.match_lookups_to_catalog(spark, str(tmp_path)).collect()}
    assert verdicts == {"Acme Tools, Inc": "match", "Birch Corp.": "no_result"}


def test_shards_follow_the_requested_order(spark):
    rows = [(f"C{i}", f"u{9 - i}", None) for i in range(10)]
    got = {r["company_name"]: r["shard"] for r in C.shard_catalog(catalog_df(spark, rows), 5, order_by=("url",)).collect()}
    # Ordered by URL, C9 (u0) and C8 (u1) come first.
    assert got["C9"] == got["C8"] == 1 and got["C1"] == got["C0"] == 5


def test_section_urls_take_the_requested_host(spark):
    cat = catalog_df(spark, [("Acme", overview("Acme", "E1"), None)])
    urls = {r["section"]: r["url"] for r in C.section_start_urls(cat, host="https://jobreviews.example").collect()}
    assert urls["reviews"] == "https://jobreviews.example/Reviews/Acme-Reviews-E1_P1.htm?filter.iso3Language=eng"
    assert urls["diversity"] == "https://jobreviews.example/Culture/Acme-DEI-E1.htm"
    assert all(u.startswith("https://jobreviews.example/") for u in urls.values())
