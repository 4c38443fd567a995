"""Route captured pages to site sections by inverting the URL templates.

Everything here is a column expression, so routing fuses into the scan's
whole-stage code and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emplens.functions import site


def path_of(url: Column | str) -> Column:
    """URL with scheme and host removed (path, query and fragment stay)."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(url, site.SCHEME_HOST_PATTERN, "")


def _nullif_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def route_columns(url: Column | str = "url") -> dict[str, Column]:
    """section, slug, employer_code and page_no expressions for a URL column."""
    path = path_of(url)
    section = F.lit(None).cast("string")
    slug = F.lit(None).cast("string")
    code = F.lit(None).cast("string")
    page = F.lit(None).cast("string")
    # Build from the last alternative backwards so the first listed wins.
    for name in reversed(list(site.ROUTE_PATTERNS)):
        pattern = site.ROUTE_PATTERNS[name]
        hit = path.rlike(pattern)
        section = F.when(hit, F.lit(name)).otherwise(section)
        slug = F.when(hit, F.regexp_extract(path, pattern, 1)).otherwise(slug)
        code = F.when(hit, F.regexp_extract(path, pattern, 2)).otherwise(code)
        if name in site.PAGED_SECTIONS:
            page = F.when(hit, F.regexp_extract(path, pattern, 3)).otherwise(page)
    directory = path.rlike(site.DIRECTORY_PATTERN)
    section = F.when(directory, F.lit("directory")).otherwise(section)
    slug = F.when(directory, F.lit(None)).otherwise(slug)
    code = F.when(directory, F.lit(None)).otherwise(code)
    page = F.when(directory, F.regexp_extract(path, site.DIRECTORY_PATTERN, 1)).otherwise(page)
    return {
        "section": section,
        "slug": _nullif_empty(slug),
        "employer_code": _nullif_empty(code),
        "page_no": _nullif_empty(page).try_cast("int"),
    }


def with_route(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add section, slug, employer_code and page_no; unrecognised URLs get NULLs."""
    return df.withColumns(route_columns(url_col))


def route_pages(snapshots: DataFrame, sections=None) -> DataFrame:
    """One row per distinct page_id with its section, slug, employer code and page number.

    With ``sections``, only pages of those sections are kept (unrecognised URLs drop).
    """
    pages = snapshots.select("page_id", "url")
    routed = with_route(pages)
    if sections is not None:
        routed = routed.filter(F.col("section").isin(*sections))
    return routed.select("page_id", "url", "section", "slug", "employer_code", "page_no").distinct()


def succeeded(df: DataFrame) -> DataFrame:
    """Captures that were delivered: no fetch error and a page body."""
    return df.filter(F.col("fetch_error").isNull() & F.col("html").isNotNull())


def section_pages(snapshots: DataFrame, sections, columns=None) -> DataFrame:
    """Successful captures of the given sections, routed, with only the needed columns."""
    sections = [sections] if isinstance(sections, str) else list(sections)
    cols = columns or ["page_id", "url", "html", "run_id", "fetched_at"]
    routed = with_route(succeeded(snapshots).select(*cols))
    return routed.filter(F.col("section").isin(sections))


# Reference SQL (DuckDB) for route_pages: the URL templates inverted with plain regexes.
ROUTED_PAGES_SQL = r"""
WITH p AS (
  SELECT DISTINCT page_id, url,
         regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', '') AS path
  FROM snapshots),
m AS (
  SELECT page_id, url, path,
    CASE
      WHEN regexp_matches(path, '^/Reviews/index\.htm\?([^#]*&)?page=([0-9]+)([&#].*)?$') THEN 'directory'
      WHEN regexp_matches(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm([?#].*)?$') THEN 'reviews'
      WHEN regexp_matches(path, '^/Salary/([^/?#]+?)-Salaries-(E[0-9]+)_P([0-9]+)\.htm([?#].*)?$') THEN 'salaries'
      WHEN regexp_matches(path, '^/Interview/([^/?#]+?)-Interview-Questions-(E[0-9]+)_P([0-9]+)\.htm([?#].*)?$') THEN 'interviews'
      WHEN regexp_matches(path, '^/Benefits/([^/?#]+?)-Benefits-(E[0-9]+)\.htm([?#].*)?$') THEN 'benefits'
      WHEN regexp_matches(path, '^/Culture/([^/?#]+?)-DEI-(E[0-9]+)\.htm([?#].*)?$') THEN 'diversity'
      WHEN regexp_matches(path, '^/Overview/Working-at-([^/?#]+?)-EI_I(E[0-9]+)\.[0-9]+,[0-9]+\.htm([?#].*)?$') THEN 'overview'
    END AS section
  FROM p)
SELECT page_id, url, section,
  CASE section
    WHEN 'reviews' THEN regexp_extract(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm', 1)
    WHEN 'salaries' THEN regexp_extract(path, '^/Salary/([^/?#]+?)-Salaries-(E[0-9]+)_P([0-9]+)\.htm', 1)
    WHEN 'interviews' THEN regexp_extract(path, '^/Interview/([^/?#]+?)-Interview-Questions-(E[0-9]+)_P([0-9]+)\.htm', 1)
    WHEN 'benefits' THEN regexp_extract(path, '^/Benefits/([^/?#]+?)-Benefits-(E[0-9]+)\.htm', 1)
    WHEN 'diversity' THEN regexp_extract(path, '^/Culture/([^/?#]+?)-DEI-(E[0-9]+)\.htm', 1)
    WHEN 'overview' THEN regexp_extract(path, '^/Overview/Working-at-([^/?#]+?)-EI_I(E[0-9]+)\.', 1)
  END AS slug,
  CASE section
    WHEN 'reviews' THEN regexp_extract(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm', 2)
    WHEN 'salaries' THEN regexp_extract(path, '^/Salary/([^/?#]+?)-Salaries-(E[0-9]+)_P([0-9]+)\.htm', 2)
    WHEN 'interviews' THEN regexp_extract(path, '^/Interview/([^/?#]+?)-Interview-Questions-(E[0-9]+)_P([0-9]+)\.htm', 2)
    WHEN 'benefits' THEN regexp_extract(path, '^/Benefits/([^/?#]+?)-Benefits-(E[0-9]+)\.htm', 2)
    WHEN 'diversity' THEN regexp_extract(path, '^/Culture/([^/?#]+?)-DEI-(E[0-9]+)\.htm', 2)
    WHEN 'overview' THEN regexp_extract(path, '^/Overview/Working-at-([^/?#]+?)-EI_I(E[0-9]+)\.', 2)
  END AS employer_code,
  TRY_CAST(CASE section
    WHEN 'reviews' THEN regexp_extract(path, '^/Reviews/([^/?#]+?)-Reviews-(E[0-9]+)_P([0-9]+)\.htm', 3)
    WHEN 'salaries' THEN regexp_extract(path, '^/Salary/([^/?#]+?)-Salaries-(E[0-9]+)_P([0-9]+)\.htm', 3)
    WHEN 'interviews' THEN regexp_extract(path, '^/Interview/([^/?#]+?)-Interview-Questions-(E[0-9]+)_P([0-9]+)\.htm', 3)
    WHEN 'directory' THEN regexp_extract(path, '^/Reviews/index\.htm\?([^#]*&)?page=([0-9]+)', 2)
  END AS INTEGER) AS page_no
FROM m
"""
