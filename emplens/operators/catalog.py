"""Company catalog jobs: index labels, employer keys, typed profiles and reconciliation.

All of these are column expressions, keyed aggregations or equi-joins. Joins against
small hand-made tables (overrides) are left to adaptive execution, which broadcasts
them only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emplens.functions import site
from emplens.operators.components import connected_components
from emplens.session import ensure_checkpoint_dir

# ---------------------------------------------------------------------------------
# Index labels
# ---------------------------------------------------------------------------------


def normalize_constituents(constituents: DataFrame) -> DataFrame:
    """Split ``Name (EXCHANGE:TICKER)`` labels into name and ticker.

    A label splits only when it holds `` (`` exactly once; otherwise (or NULL) the
    row is kept with error ``split``. A name ending in ``Inc.`` loses that dot;
    ``Corp.`` and ``Ltd.`` keep theirs. The ticker is the text after the last colon,
    with trailing ``)`` removed.
    """
    label = F.col("label")
    pieces = F.size(F.split(label, r" \(", -1)) - 1
    splits = label.isNotNull() & (pieces == 1)
    name = F.substring_index(label, " (", 1)
    name = F.when(name.endswith("Inc."), F.regexp_replace(name, r"\.\z", "")).otherwise(name)
    ticker = F.regexp_replace(F.substring_index(F.substring_index(label, " (", -1), ":", -1), r"\)+\z", "")
    return constituents.select(
        "seq",
        F.when(splits, name).alias("company_name"),
        F.when(splits, ticker).alias("ticker"),
        F.when(~splits | label.isNull(), F.lit("split")).alias("error"),
    )


def clean_names(constituents: DataFrame) -> DataFrame:
    """Index names that split cleanly: seq, company_name, ticker."""
    return normalize_constituents(constituents).filter(F.col("error").isNull()).drop("error")


# ---------------------------------------------------------------------------------
# Employer keys and URLs
# ---------------------------------------------------------------------------------


def employer_key_columns(url: Column) -> tuple[Column, Column, Column]:
    """(found, slug, employer_code) from the first ``Working-at-...-EI_I<code>`` match."""
    found = url.isNotNull() & url.rlike(site.EMPLOYER_KEY_PATTERN)
    slug = F.when(found, F.regexp_extract(url, site.EMPLOYER_KEY_PATTERN, 1))
    code = F.when(found, F.regexp_extract(url, site.EMPLOYER_KEY_PATTERN, 2))
    return found, slug, code


def extract_employer_keys(catalog: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Add slug and employer_code; drop rows without them unless ``keep_unmatched``."""
    found, slug, code = employer_key_columns(F.col("url"))
    out = catalog.withColumns({"slug": slug, "employer_code": code})
    return out if keep_unmatched else out.filter(found)


def catalog_companies(catalog: DataFrame) -> DataFrame:
    """Distinct (slug, employer_code) pairs of the catalog."""
    return extract_employer_keys(catalog).select("slug", "employer_code").distinct()


def section_url(section: str, slug: Column, code: Column, page_no: Column | None = None,
                status: Column | None = None, host: str = site.DEFAULT_HOST) -> Column:
    """Build a section URL from the templates (no URL is built without a code)."""
    template = site.URL_TEMPLATES[section]
    parts: list[Column] = [F.lit(host)]
    text = template
    while text:
        start = text.find("{")
        if start < 0:
            parts.append(F.lit(text))
            break
        if start:
            parts.append(F.lit(text[:start]))
        end = text.index("}", start)
        field = text[start + 1:end]
        parts.append({"slug": slug, "code": code, "n": page_no, "status": status}[field].cast("string"))
        text = text[end + 1:]
    return F.when(code.isNotNull() & slug.isNotNull(), F.concat(*parts))


def section_start_urls(catalog: DataFrame, host: str = site.DEFAULT_HOST) -> DataFrame:
    """The first URL of each crawl section for every catalog company."""
    companies = catalog_companies(catalog)
    slug, code, one = F.col("slug"), F.col("employer_code"), F.lit(1)
    entries = F.array(*[
        F.struct(F.lit(name).alias("section"),
                 section_url(name, slug, code, one if name in site.PAGED_SECTIONS else None, host=host).alias("url"))
        for name in site.CRAWL_SECTIONS
    ])
    return companies.select("employer_code", "slug", F.inline(entries))


# ---------------------------------------------------------------------------------
# Typed profiles
# ---------------------------------------------------------------------------------
SIZE_SEGMENT = r"^(\d[\d,]* to \d[\d,]* Employees|\d[\d,]*\+ Employees|Unknown)$"
_UNITS = {"million": 1_000_000, "billion": 1_000_000_000, "thousand": 1_000, "trillion": 1_000_000_000_000}


def _unit_factor(unit: Column) -> Column:
    expr = F.lit(None).cast("double")
    for name, factor in _UNITS.items():
        expr = F.when(F.lower(unit) == name, F.lit(float(factor))).otherwise(expr)
    return expr


def _money(amount: Column, unit: Column) -> Column:
    return (F.regexp_replace(amount, ",", "").try_cast("double") * _unit_factor(unit)).try_cast("bigint")


def _first_matching(segments: Column, pattern: str) -> Column:
    return F.get(F.filter(segments, lambda s: s.rlike(pattern)), 0)


def type_company_profiles(catalog: DataFrame, keep=("company_name",)) -> DataFrame:
    """Unpack ``Company Info`` into typed columns.

    Shape: ``[website; ]city, country; size; [N Locations; ]Type: kind[ (TICKER)];
    [Founded in YYYY; ]Revenue: band[; industry]``. The size segment anchors the
    layout: headquarters precedes it and the website precedes that. ``Manually
    fixed``, NULL, or text without a size segment gives an all-NULL profile. The
    columns named in ``keep`` are carried through unchanged.

    The text is split once and each segment is picked out in its own projection, so
    later steps refer to computed columns instead of repeating the split.
    """
    keep = list(keep)
    info = F.col("company_info")
    segs = F.col("_segs")
    split = catalog.select(*keep, F.split(info, "; ", -1).alias("_segs"))
    located = split.select(
        *keep, "_segs",
        F.array_position(F.transform(segs, lambda x: x.rlike(SIZE_SEGMENT)), True).alias("_size_pos"),
        F.array_position(F.transform(segs, lambda x: x.startswith("Revenue:")), True).alias("_rev_pos"),
    )
    size_pos, rev_pos = F.col("_size_pos"), F.col("_rev_pos")
    segments = located.select(
        *keep,
        (segs.isNotNull() & (size_pos > 0)).alias("_parsed"),
        F.get(segs, (size_pos - 1).cast("int")).alias("_size"),
        F.when(size_pos >= 2, F.get(segs, (size_pos - 2).cast("int"))).alias("_hq"),
        F.when(size_pos >= 3, F.get(segs, (size_pos - 3).cast("int"))).alias("_website"),
        F.slice(segs, (size_pos + 1).cast("int"), F.greatest(F.size(segs) - size_pos, F.lit(0))).alias("_tail"),
        F.when(rev_pos > 0, F.get(segs, (rev_pos - 1).cast("int"))).alias("_rev"),
        F.when(rev_pos > 0, F.slice(segs, (rev_pos + 1).cast("int"),
                                    F.greatest(F.size(segs) - rev_pos, F.lit(0)))).alias("_after_rev"),
    )
    tail, hq, size_seg = F.col("_tail"), F.col("_hq"), F.col("_size")
    parts = segments.select(
        *keep, "_parsed", "_website", "_hq", "_size", "_after_rev",
        _first_matching(tail, r"^\d[\d,]* Locations?$").alias("_loc"),
        F.regexp_replace(_first_matching(tail, r"^Type: "), r"^Type: ", "").alias("_type"),
        _first_matching(tail, r"^Founded in \d+").alias("_founded"),
        F.trim(F.regexp_replace(F.regexp_replace(F.col("_rev"), r"^Revenue:\s*", ""), r"\s*\(USD\)\s*$", ""))
        .alias("_band"),
    )

    hq_city = F.when(hq.contains(", "), F.regexp_extract(hq, r"^(.*), ", 1)).otherwise(hq)
    hq_country = F.when(hq.contains(", "), F.regexp_extract(hq, r"^.*, (.*)$", 1))
    hq_country = F.when(hq_country == "US", F.lit("United States")).otherwise(hq_country)

    emp_min = F.regexp_replace(F.regexp_extract(size_seg, r"^(\d[\d,]*)", 1), ",", "").try_cast("int")
    emp_max = F.regexp_replace(F.regexp_extract(size_seg, r" to (\d[\d,]*) Employees", 1), ",", "").try_cast("int")
    locations = F.regexp_replace(F.regexp_extract(F.col("_loc"), r"^(\d[\d,]*)", 1), ",", "").try_cast("int")

    type_body = F.col("_type")
    has_ticker = type_body.rlike(r"\([^()]*\)\s*$")
    company_type = F.when(has_ticker, F.regexp_replace(type_body, r"\s*\([^()]*\)\s*$", "")).otherwise(type_body)
    ticker = F.when(has_ticker, F.trim(F.regexp_extract(type_body, r"\(([^()]*)\)\s*$", 1)))
    ticker = F.when(ticker != "", ticker)

    founded = F.regexp_extract(F.col("_founded"), r"^Founded in (\d+)", 1).try_cast("int")

    band = F.col("_band")
    units = "(million|billion|thousand|trillion)"
    rng = rf"^\$([\d.,]+)\s*{units}?\s+to\s+\$([\d.,]+)\s*{units}$"
    is_range = band.rlike(rng)
    hi_unit = F.regexp_extract(band, rng, 4)
    lo_unit = F.regexp_extract(band, rng, 2)
    lo_unit = F.when(lo_unit == "", hi_unit).otherwise(lo_unit)
    plus = rf"^\$([\d.,]+)\+\s*{units}$"
    less = rf"^Less than \$([\d.,]+)\s*{units}$"
    rev_min = (F.when(is_range, _money(F.regexp_extract(band, rng, 1), lo_unit))
               .when(band.rlike(plus), _money(F.regexp_extract(band, plus, 1), F.regexp_extract(band, plus, 2))))
    rev_max = (F.when(is_range, _money(F.regexp_extract(band, rng, 3), hi_unit))
               .when(band.rlike(less), _money(F.regexp_extract(band, less, 1), F.regexp_extract(band, less, 2))))

    after_rev = F.col("_after_rev")
    industry = F.when(F.size(after_rev) > 0, F.array_join(after_rev, "; "))

    cols = {
        "website": F.col("_website"), "hq_city": hq_city, "hq_country": hq_country,
        "employees_min": emp_min, "employees_max": emp_max, "locations": locations,
        "company_type": company_type, "ticker": ticker, "founded": founded,
        "revenue_min_usd": rev_min, "revenue_max_usd": rev_max, "industry": industry,
    }
    parsed = F.coalesce(F.col("_parsed"), F.lit(False))
    return parts.select(*keep, *[F.when(parsed, c).alias(n) for n, c in cols.items()])


def profile_country_counts(catalog: DataFrame) -> DataFrame:
    """Distinct catalog companies per headquarters country."""
    profiles = type_company_profiles(catalog).filter(F.col("hq_country").isNotNull())
    return profiles.groupBy("hq_country").agg(F.count_distinct("company_name").alias("companies"))


# ---------------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------------


def apply_catalog_overrides(catalog: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the URL of overridden names and mark their profile ``Manually fixed``.

    One override per name, matched exactly; overrides naming no catalog row add nothing.
    """
    fixes = overrides.select(F.col("company_name").alias("_name"), F.col("url").alias("_url"))
    joined = catalog.join(fixes, catalog["company_name"] == fixes["_name"], "left")
    hit = F.col("_name").isNotNull()
    return joined.select(
        "company_name",
        F.when(hit, F.col("_url")).otherwise(F.col("url")).alias("url"),
        F.when(hit, F.lit("Manually fixed")).otherwise(F.col("company_info")).alias("company_info"),
    )


def catalog_collisions(catalog: DataFrame) -> DataFrame:
    """Employer codes on more than one catalog row: ``duplicate`` (one name) or ``conflict``."""
    keys = extract_employer_keys(catalog)
    grouped = keys.groupBy("employer_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("company_name").alias("n_names"))
    return grouped.filter(F.col("n_rows") > 1).withColumn(
        "kind", F.when(F.col("n_names") == 1, F.lit("duplicate")).otherwise(F.lit("conflict")))


def catalog_name_clusters(catalog: DataFrame) -> DataFrame:
    """Connected components of catalog names linked by shared employer codes, however long the chain.

    Each code links its names to the smallest of them, so a code shared by a huge number of
    names adds one link per name. A cluster is named after its smallest name.
    """
    names = extract_employer_keys(catalog).select("company_name", "employer_code").distinct()
    smallest = names.groupBy("employer_code").agg(F.min("company_name").alias("b"))
    links = names.join(smallest, "employer_code").select(F.col("company_name").alias("a"), "b")
    clusters = connected_components(links)
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, "component").select(
        F.col("node").alias("company_name"), F.col("component").alias("cluster_id"), "size")


def contiguous_shards(df: DataFrame, order: list[Column], shards: int) -> DataFrame:
    """Add ``shard``: rows in ``order`` cut into ``shards`` contiguous runs of
    ``max(1, floor(n / shards))`` rows, numbered from 1, the last taking the remainder.

    Ranks come from a range-partitioned sort plus per-partition offsets (one small row
    per partition, so the broadcast is bounded by the partition count); no step puts
    all rows into a single window or task. The sorted rows are written once with
    ``checkpoint()`` so their positions stay fixed if a task is retried.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = df.columns
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    ).fillna(0, subset=["_offset"])
    ranked = ordered.join(F.broadcast(offsets), "_part").withColumn(
        "_rank", F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    size = F.greatest(F.lit(1), F.floor(F.col("_total") / F.lit(shards)))
    shard = F.least(F.floor(F.col("_rank") / size) + 1, F.lit(shards)).cast("int")
    return ranked.select(*columns, shard.alias("shard"))


def shard_catalog(catalog: DataFrame, shards: int = 6,
                  order_by=("company_name", "url", "company_info")) -> DataFrame:
    """Number contiguous shards of ``max(1, floor(n / shards))`` rows; the last takes the rest.

    Rows are ordered by the ``order_by`` columns (byte order, NULL first); by default
    name, URL and info.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    return contiguous_shards(catalog.select("company_name", "url", "company_info"), order, shards)


def attach_company(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give records the name of every catalog company sharing their employer code.

    A code listed on two catalog rows yields each record twice; unknown codes drop.
    The catalog side is small and is broadcast by adaptive execution when its
    measured size allows; otherwise skew-join splitting handles hot codes.
    """
    names = extract_employer_keys(catalog).select("employer_code", "company_name")
    return records.join(names, "employer_code", "inner")


# ---------------------------------------------------------------------------------
# Resolving index names to overview lookups
# ---------------------------------------------------------------------------------


def earliest_lookups(lookups: DataFrame) -> DataFrame:
    """Per searched name, the successful lookup with the earliest time (NULL last), then lowest page_id."""
    ok = lookups.filter(F.col("url").isNotNull())
    best = F.min(F.struct(F.col("fetched_at").isNull().alias("k0"), F.col("fetched_at").alias("k1"),
                          F.col("page_id").alias("k2"), F.col("url").alias("url"),
                          F.col("company_info").alias("company_info")))
    return ok.groupBy("query_name").agg(best.alias("b")).select(
        "query_name", F.col("b.url").alias("url"), F.col("b.company_info").alias("company_info"),
        F.col("b.k2").alias("page_id"), F.col("b.k1").alias("fetched_at"))


def resolve_companies(names: DataFrame, lookups: DataFrame, limit: int | None = None) -> DataFrame:
    """Pair each of the first ``limit`` names (lowest seq) with its earliest successful lookup."""
    if limit is not None:
        names = names.orderBy("seq").limit(limit)
    best = earliest_lookups(lookups)
    return names.join(best, names["company_name"] == best["query_name"], "inner").select(
        "seq", "company_name", "url", "company_info", "page_id")


def unresolved_companies(names: DataFrame, lookups: DataFrame) -> DataFrame:
    """Names with no successful lookup, and how many captures searched for them."""
    resolved = resolve_companies(names, lookups).select("seq")
    attempts = lookups.groupBy("query_name").agg(F.count_distinct("page_id").alias("attempts"))
    missing = names.join(resolved, "seq", "left_anti")
    return missing.join(attempts, missing["company_name"] == attempts["query_name"], "left").select(
        "seq", "company_name", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))


def lookup_match_scores(lookups: DataFrame, names: DataFrame) -> DataFrame:
    """Judge whether each lookup landed on the searched company, not the site's first suggestion.

    The searched name and the company slug in the final URL are reduced to lower-case
    word sets without legal suffixes; their overlap (Jaccard) decides the match. Each
    lookup is also tied to the index label it came from, when one matches exactly.
    """
    suffixes = r"\b(inc|corp|corporation|ltd|limited|plc|llc|co|company|group|holdings|sa|ag|nv|se)\b"

    def words(c: Column) -> Column:
        lowered = F.lower(F.regexp_replace(c, r"[-_&,.()']+", " "))
        lowered = F.regexp_replace(lowered, r"\band\b", " ")
        lowered = F.regexp_replace(lowered, suffixes, " ")
        return F.array_distinct(F.filter(F.split(F.trim(lowered), r"\s+"), lambda w: w != ""))

    found, slug, code = employer_key_columns(F.col("url"))
    scored = lookups.select(
        "page_id", "query_name", "fetched_at", "url",
        F.when(found, slug).alias("slug"), F.when(found, code).alias("employer_code"),
    ).withColumns({"_q": words(F.col("query_name")), "_s": words(F.col("slug"))})
    inter = F.size(F.array_intersect("_q", "_s"))
    union = F.size(F.array_union("_q", "_s"))
    scored = scored.withColumn("similarity", F.when(F.col("slug").isNotNull() & (union > 0), inter / union))
    labels = names.select("seq", F.col("company_name").alias("_name"))
    joined = scored.join(labels, scored["query_name"] == labels["_name"], "left")
    verdict = (F.when(F.col("url").isNull(), F.lit("no_result"))
               .when(F.col("slug").isNull(), F.lit("no_employer_key"))
               .when(F.col("similarity") >= 0.5, F.lit("match"))
               .otherwise(F.lit("suspect")))
    return joined.select(
        "page_id", "seq", "query_name", "url", "slug", "employer_code",
        F.round("similarity", 4).alias("similarity"), verdict.alias("verdict"),
        (verdict == "match").alias("matched"),
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for testing the jobs above
# ---------------------------------------------------------------------------------
NORMALIZED_CONSTITUENTS_SQL = r"""
WITH t AS (
  SELECT seq, label,
         label IS NOT NULL AND (length(label) - length(replace(label, ' (', ''))) = 2 AS splits,
         split_part(label, ' (', 1) AS name,
         split_part(label, ' (', 2) AS rest
  FROM constituents)
SELECT seq,
       CASE WHEN splits THEN CASE WHEN ends_with(name, 'Inc.') THEN left(name, length(name) - 1) ELSE name END END
         AS company_name,
       CASE WHEN splits THEN regexp_replace(string_split(rest, ':')[-1], '\)+$', '') END AS ticker,
       CASE WHEN NOT coalesce(splits, false) THEN 'split' END AS error
FROM t
"""

EMPLOYER_KEYS_SQL = r"""
SELECT company_name, url, company_info,
       regexp_extract(url, 'Working-at-(.*?)-EI_I(E\d+)', 1) AS slug,
       regexp_extract(url, 'Working-at-(.*?)-EI_I(E\d+)', 2) AS employer_code
FROM catalog
WHERE url IS NOT NULL AND regexp_matches(url, 'Working-at-(.*?)-EI_I(E\d+)')
"""

OVERRIDDEN_CATALOG_SQL = r"""
SELECT c.company_name,
       CASE WHEN o.company_name IS NOT NULL THEN o.url ELSE c.url END AS url,
       CASE WHEN o.company_name IS NOT NULL THEN 'Manually fixed' ELSE c.company_info END AS company_info
FROM catalog c LEFT JOIN overrides o ON c.company_name = o.company_name
"""

CATALOG_COLLISIONS_SQL = r"""
WITH k AS (
  SELECT company_name, regexp_extract(url, 'Working-at-(.*?)-EI_I(E\d+)', 2) AS employer_code
  FROM catalog WHERE url IS NOT NULL AND regexp_matches(url, 'Working-at-(.*?)-EI_I(E\d+)'))
SELECT employer_code, count(*) AS n_rows, count(DISTINCT company_name) AS n_names,
       CASE WHEN count(DISTINCT company_name) = 1 THEN 'duplicate' ELSE 'conflict' END AS kind
FROM k GROUP BY employer_code HAVING count(*) > 1
"""

SECTION_START_URLS_SQL = r"""
WITH c AS (
  SELECT DISTINCT regexp_extract(url, 'Working-at-(.*?)-EI_I(E\d+)', 1) AS slug,
                  regexp_extract(url, 'Working-at-(.*?)-EI_I(E\d+)', 2) AS employer_code
  FROM catalog WHERE url IS NOT NULL AND regexp_matches(url, 'Working-at-(.*?)-EI_I(E\d+)')),
s(section) AS (VALUES ('reviews'), ('salaries'), ('interviews'), ('benefits'), ('diversity'))
SELECT employer_code, slug, section,
       'https://www.jobreviews.example' || CASE section
         WHEN 'reviews' THEN '/Reviews/' || slug || '-Reviews-' || employer_code || '_P1.htm?filter.iso3Language=eng'
         WHEN 'salaries' THEN '/Salary/' || slug || '-Salaries-' || employer_code || '_P1.htm'
         WHEN 'interviews' THEN '/Interview/' || slug || '-Interview-Questions-' || employer_code || '_P1.htm'
         WHEN 'benefits' THEN '/Benefits/' || slug || '-Benefits-' || employer_code || '.htm'
         ELSE '/Culture/' || slug || '-DEI-' || employer_code || '.htm' END AS url
FROM c CROSS JOIN s
"""

CATALOG_NAME_CLUSTERS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT DISTINCT company_name, regexp_extract(url, 'Working-at-(.*?)-EI_I(E\d+)', 2) AS employer_code
  FROM catalog WHERE url IS NOT NULL AND regexp_matches(url, 'Working-at-(.*?)-EI_I(E\d+)')),
linked AS (
  SELECT DISTINCT a.company_name AS name, b.company_name AS other
  FROM k a JOIN k b ON a.employer_code = b.employer_code),
reach(name, other) AS (
  SELECT name, other FROM linked
  UNION
  SELECT r.name, l.other FROM reach r JOIN linked l ON r.other = l.name)
SELECT name AS company_name, min(other) AS cluster_id, count(DISTINCT other) AS size
FROM reach GROUP BY name
"""

_TYPED_PROFILES_CTE = r"""
WITH s AS (
  SELECT company_name, company_info, string_split(company_info, '; ') AS segs FROM catalog),
p AS (
  SELECT company_name, company_info, segs,
    coalesce(list_position(list_transform(segs, lambda x: regexp_matches(x,
      '^(\d[\d,]* to \d[\d,]* Employees|\d[\d,]*\+ Employees|Unknown)$')), true), 0) AS size_pos,
    coalesce(list_position(list_transform(segs, lambda x: starts_with(x, 'Revenue:')), true), 0) AS rev_pos
  FROM s),
q AS (
  SELECT company_name, company_info IS NOT NULL AND size_pos > 0 AS parsed,
    segs[size_pos] AS size_seg,
    CASE WHEN size_pos >= 2 THEN segs[size_pos - 1] END AS hq,
    CASE WHEN size_pos >= 3 THEN segs[size_pos - 2] END AS website,
    list_slice(segs, size_pos + 1, len(segs)) AS tail,
    CASE WHEN rev_pos > 0 THEN segs[rev_pos] END AS rev_seg,
    CASE WHEN rev_pos > 0 THEN list_slice(segs, rev_pos + 1, len(segs)) END AS after_rev
  FROM p),
r AS (
  SELECT *,
    list_filter(tail, lambda x: regexp_matches(x, '^\d[\d,]* Locations?$'))[1] AS loc_seg,
    regexp_replace(list_filter(tail, lambda x: regexp_matches(x, '^Type: '))[1], '^Type: ', '') AS type_body,
    list_filter(tail, lambda x: regexp_matches(x, '^Founded in \d+'))[1] AS founded_seg,
    trim(regexp_replace(regexp_replace(rev_seg, '^Revenue:\s*', ''), '\s*\(USD\)\s*$', '')) AS band
  FROM q),
b AS (
  SELECT *,
    regexp_matches(type_body, '\([^()]*\)\s*$') AS has_ticker,
    regexp_matches(band, '^\$([\d.,]+)\s*(million|billion|thousand|trillion)?\s+to\s+\$([\d.,]+)\s*(million|billion|thousand|trillion)$') AS is_range,
    regexp_extract(band, '^\$([\d.,]+)\s*(million|billion|thousand|trillion)?\s+to\s+\$([\d.,]+)\s*(million|billion|thousand|trillion)$', 1) AS lo_amount,
    regexp_extract(band, '^\$([\d.,]+)\s*(million|billion|thousand|trillion)?\s+to\s+\$([\d.,]+)\s*(million|billion|thousand|trillion)$', 2) AS lo_unit,
    regexp_extract(band, '^\$([\d.,]+)\s*(million|billion|thousand|trillion)?\s+to\s+\$([\d.,]+)\s*(million|billion|thousand|trillion)$', 3) AS hi_amount,
    regexp_extract(band, '^\$([\d.,]+)\s*(million|billion|thousand|trillion)?\s+to\s+\$([\d.,]+)\s*(million|billion|thousand|trillion)$', 4) AS hi_unit,
    regexp_extract(band, '^\$([\d.,]+)\+\s*(million|billion|thousand|trillion)$', 1) AS plus_amount,
    regexp_extract(band, '^\$([\d.,]+)\+\s*(million|billion|thousand|trillion)$', 2) AS plus_unit,
    regexp_extract(band, '^Less than \$([\d.,]+)\s*(million|billion|thousand|trillion)$', 1) AS less_amount,
    regexp_extract(band, '^Less than \$([\d.,]+)\s*(million|billion|thousand|trillion)$', 2) AS less_unit
  FROM r),
money AS (
  SELECT *,
    CASE WHEN is_range THEN TRY_CAST(trunc(TRY_CAST(replace(lo_amount, ',', '') AS DOUBLE)
           * CASE lower(CASE WHEN lo_unit = '' THEN hi_unit ELSE lo_unit END) WHEN 'thousand' THEN 1e3 WHEN 'million' THEN 1e6
                  WHEN 'billion' THEN 1e9 WHEN 'trillion' THEN 1e12 END) AS BIGINT)
         WHEN plus_amount <> '' THEN TRY_CAST(trunc(TRY_CAST(replace(plus_amount, ',', '') AS DOUBLE)
           * CASE lower(plus_unit) WHEN 'thousand' THEN 1e3 WHEN 'million' THEN 1e6 WHEN 'billion' THEN 1e9
                  WHEN 'trillion' THEN 1e12 END) AS BIGINT) END AS rev_min,
    CASE WHEN is_range THEN TRY_CAST(trunc(TRY_CAST(replace(hi_amount, ',', '') AS DOUBLE)
           * CASE lower(hi_unit) WHEN 'thousand' THEN 1e3 WHEN 'million' THEN 1e6 WHEN 'billion' THEN 1e9
                  WHEN 'trillion' THEN 1e12 END) AS BIGINT)
         WHEN less_amount <> '' THEN TRY_CAST(trunc(TRY_CAST(replace(less_amount, ',', '') AS DOUBLE)
           * CASE lower(less_unit) WHEN 'thousand' THEN 1e3 WHEN 'million' THEN 1e6 WHEN 'billion' THEN 1e9
                  WHEN 'trillion' THEN 1e12 END) AS BIGINT) END AS rev_max
  FROM b),
typed AS (
  SELECT company_name,
    CASE WHEN parsed THEN website END AS website,
    CASE WHEN parsed THEN CASE WHEN contains(hq, ', ') THEN regexp_extract(hq, '^(.*), ', 1) ELSE hq END END AS hq_city,
    CASE WHEN parsed AND contains(hq, ', ') THEN
      CASE WHEN regexp_extract(hq, '^.*, (.*)$', 1) = 'US' THEN 'United States' ELSE regexp_extract(hq, '^.*, (.*)$', 1) END
    END AS hq_country,
    CASE WHEN parsed THEN TRY_CAST(replace(regexp_extract(size_seg, '^(\d[\d,]*)', 1), ',', '') AS INTEGER) END AS employees_min,
    CASE WHEN parsed THEN TRY_CAST(replace(regexp_extract(size_seg, ' to (\d[\d,]*) Employees', 1), ',', '') AS INTEGER) END
      AS employees_max,
    CASE WHEN parsed THEN TRY_CAST(replace(regexp_extract(loc_seg, '^(\d[\d,]*)', 1), ',', '') AS INTEGER) END AS locations,
    CASE WHEN parsed THEN CASE WHEN has_ticker THEN regexp_replace(type_body, '\s*\([^()]*\)\s*$', '') ELSE type_body END
    END AS company_type,
    CASE WHEN parsed AND has_ticker THEN nullif(trim(regexp_extract(type_body, '\(([^()]*)\)\s*$', 1)), '') END AS ticker,
    CASE WHEN parsed THEN TRY_CAST(regexp_extract(founded_seg, '^Founded in (\d+)', 1) AS INTEGER) END AS founded,
    CASE WHEN parsed THEN rev_min END AS revenue_min_usd,
    CASE WHEN parsed THEN rev_max END AS revenue_max_usd,
    CASE WHEN parsed AND len(after_rev) > 0 THEN array_to_string(after_rev, '; ') END AS industry
  FROM money)
"""

TYPED_PROFILES_SQL = _TYPED_PROFILES_CTE + "SELECT * FROM typed"

PROFILE_COUNTRY_COUNTS_SQL = _TYPED_PROFILES_CTE + """
SELECT hq_country, count(DISTINCT company_name) AS companies FROM typed WHERE hq_country IS NOT NULL GROUP BY hq_country
"""

CATALOG_SHARDS_SQL = r"""
WITH r AS (
  SELECT company_name, url, company_info,
         row_number() OVER (ORDER BY company_name ASC NULLS FIRST, url ASC NULLS FIRST,
                                     company_info ASC NULLS FIRST) - 1 AS rk,
         count(*) OVER () AS n
  FROM catalog)
SELECT company_name, url, company_info,
       CAST(least(floor(rk / greatest(1, floor(n / 6))) + 1, 6) AS INTEGER) AS shard
FROM r
"""
