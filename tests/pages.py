"""Small hand-written pages for the extraction tests.

Every page, company, review and salary here is made up for the tests; the markup
only mimics the shape of the review site's pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emplens.functions import site
from emplens.sources.snapshots import SNAPSHOT_SCHEMA

R = site.R
HOST = "https://www.jobreviews.example"

APPROVE = f'<svg><path d="{site.APPROVE_PATH}"></path></svg>'
DISAPPROVE = f'<svg><path d="{site.DISAPPROVE_PATH}"></path></svg>'
NO_OPINION = '<svg><rect width="17.461" height="3" x="3.395" y="10"></rect></svg>'
NOT_APPLICABLE = '<svg><circle cx="12" cy="12" r="7.5"></circle></svg>'
UNKNOWN_ICON = '<svg><path d="M0 0h1v1z"></path></svg>'


def card(rating="4.0", title="Good place", pro="Nice team", con="Long hours", icons=None,
         date="Jan 5, 2026", employee="Engineer", details="Current employee", location="Springfield") -> str:
    """One review card; ``icons=None`` leaves out the icon container entirely."""
    icon_html = "" if icons is None else f'<div class="{R}iconContainer">{"".join(icons)}</div>'
    return (
        f'<div class="{R}topReview">'
        f'<span class="{R}overallRating">{rating}</span>'
        f'<a class="{R}detailsLink {R}title" href="#">{title}</a>'
        f'<span class="{R}reviewDate">{date}</span>'
        f'<span class="{R}employee">{employee}</span>'
        f'<span class="{R}employeeDetails">{details}</span>'
        f'<span class="{R}location">{location}</span>'
        f"{icon_html}"
        f'<span data-test="pros">{pro}</span><span data-test="cons">{con}</span>'
        "</div>"
    )


def review_page(cards: list[str], state: str = "", footer: str | None = "Showing 1 - 10 of 1,234 Reviews") -> str:
    footer_html = "" if footer is None else f'<div class="paginationFooter">{footer}</div>'
    return (
        "<html><head><script>var other = 1;</script>"
        f"<script>window.appCache = {{{state}}};</script></head>"
        f"<body>{''.join(cards)}{footer_html}</body></html>"
    )


def salary_row(title="Engineer", total="$100K", detail: str | None = "$90K | $10K", title_cell=True, pay_cell=True) -> str:
    cells = ""
    if title_cell:
        cells += f'<td data-testid="jobTitle"><a href="#">{title}</a></td>'
    if pay_cell:
        sub = "" if detail is None else f'<p class="salarylist_sub-data__MsmA5">{detail}</p>'
        cells += f'<td data-testid="totalComp"><p class="salarylist_bold__J20df">{total}</p>{sub}</td>'
    return f'<tr class="salarylist_table-row__ThC_D">{cells}</tr>'


def salary_page(rows: list[str], total_text: str | None = "1 - 20 of 6,960") -> str:
    counter = "" if total_text is None else f"<p>{total_text}</p>"
    return f"<html><body><div><table>{''.join(rows)}</table><nav>pages</nav>{counter}</div></body></html>"


def interview_page(rows_html: str, footer: str | None = "1 - 10 of 2,345 Interviews") -> str:
    footer_html = "" if footer is None else f'<div class="paginationFooter">{footer}</div>'
    return f'<html><body><div data-test="InterviewList">{rows_html}</div>{footer_html}</body></html>'


def benefits_page(options: list[str | None] | None = None, countries: list[str] | None = None,
                  rating: str | None = "4.1", with_strong: bool = True, count: str | None = "1,024 Ratings") -> str:
    parts = []
    if countries is not None:
        labels = "".join(f'<span class="dropdownOptionLabel">{c}</span>' for c in countries)
        parts.append(f'<div aria-label="Location">{labels}</div>')
    if options is not None:
        opts = "".join('<option>Any</option>' if v is None else f'<option value="{v}">{v}</option>' for v in options)
        parts.append(f'<select data-test="employee-status-filter">{opts}</select>')
    if rating is not None:
        inner = f"<strong>{rating}</strong>" if with_strong else f"<span>{rating}</span>"
        parts.append(f'<div data-test="benefit-rating">{inner}</div>')
    if count is not None:
        parts.append(f'<div class="d-flex justify-content-center mb css-1uyte9r">{count}</div>')
    return f"<html><body>{''.join(parts)}</body></html>"


def diversity_page(title: str | None = "Women", rating: str | None = "4.2", percents=("80", "70", "60"),
                   bars=("4.1", "4.0", "3.9", "3.8", "3.7", "3.6"), dialog: bool = True) -> str:
    if not dialog:
        return "<html><body><p>No dialog</p></body></html>"
    body = ""
    if title is not None:
        body += f'<h2 class="mt-0 mb css-93svrw el6ke055">{title}</h2>'
    if rating is not None:
        body += f'<span class="my-0 mr-xsm gd-ui-star css-1dq5rja el6ke054">{rating}</span>'
    body += "".join(f'<svg><text><tspan class="emtn-lc7fha">{p}</tspan></text></svg>' for p in percents)
    body += "".join(
        f'<div class="ratingBarFill d-flex justify-content-end align-items-center px-xsm">{b}</div>' for b in bars)
    return f'<html><body><div class="modal_content">{body}</div></body></html>'


def reviews_url(slug="Acme", code="E100", page=1, host=HOST) -> str:
    return f"{host}/Reviews/{slug}-Reviews-{code}_P{page}.htm?filter.iso3Language=eng"


def salaries_url(slug="Acme", code="E100", page=1, host=HOST) -> str:
    return f"{host}/Salary/{slug}-Salaries-{code}_P{page}.htm"


def interviews_url(slug="Acme", code="E100", page=1, host=HOST) -> str:
    return f"{host}/Interview/{slug}-Interview-Questions-{code}_P{page}.htm"


def benefits_url(slug="Acme", code="E100", status: str | None = None, host=HOST) -> str:
    url = f"{host}/Benefits/{slug}-Benefits-{code}.htm"
    return url if status is None else f"{url}?filter.employmentStatus={status}"


def diversity_url(slug="Acme", code="E100", host=HOST) -> str:
    return f"{host}/Culture/{slug}-DEI-{code}.htm"


T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def snapshots(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A snapshots table from dicts; absent columns are NULL, times default to T0 + page_id seconds."""
    full = []
    for r in rows:
        row = {name: None for name in SNAPSHOT_SCHEMA.names}
        row["fetched_at"] = T0 + dt.timedelta(seconds=r["page_id"])
        row.update(r)
        full.append(tuple(row[name] for name in SNAPSHOT_SCHEMA.names))
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)
