"""emplens: employer-review page extraction as Spark jobs.

Captured review-site pages (a table or stream of HTML snapshots) are routed by URL,
parsed once per page, and turned into review, salary, interview, benefit and
diversity tables; company catalogs are cleaned and reconciled; expected and missing
pages are planned; and each company's crawl progress is tracked. Every job is a
function from DataFrames to DataFrames so that Catalyst sees one plan per query.
"""

__all__ = ["session"]
