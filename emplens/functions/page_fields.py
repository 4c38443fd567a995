"""Per-page field pulls: one pass over a parsed page returns raw fields as arrays.

Each ``*_fields(html, url)`` function returns a dict shaped like its ``*_TYPE``
struct. They only walk the tree and read text; deciding rows, positions, modes,
splits and casts is left to Spark expressions in the operators.
"""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from emplens.functions import site
from emplens.functions.html_tree import (
    parse,
    script_texts,
    tag_is,
    with_attr,
    with_class,
    with_classes,
    with_exact_class,
)

S = StringType()


def _arr(t):
    return ArrayType(t, True)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------------------------
# Review pages
# ---------------------------------------------------------------------------------
CARD_TYPE = _struct(
    ("rating", S), ("title", S), ("date", S), ("employee", S), ("employee_details", S),
    ("location", S), ("pro", S), ("con", S), ("has_icon_container", BooleanType()),
    ("icons", _arr(S)),
)
REVIEW_PAGE_TYPE = _struct(
    ("cards", _arr(CARD_TYPE)),
    ("page_recommend", _arr(S)),
    ("page_ceo_approval", _arr(S)),
    ("page_business_outlook", _arr(S)),
    ("page_verdict_error", S),
    ("app_state", S),
    ("footer_found", BooleanType()),
    ("footer_text", S),
    ("parse_error", S),
)

_VERDICT_TESTS = (
    ("Approve", with_attr("path", "d", site.APPROVE_PATH)),
    ("Disapprove", with_attr("path", "d", site.DISAPPROVE_PATH)),
    ("No Opinion", with_attr("rect", "width", site.NO_OPINION_RECT_WIDTH)),
    ("N/A", with_attr("circle", "r", site.NA_CIRCLE_R)),
)


def _text_or_none(el, rule: str = "ends"):
    if el is None:
        return None
    if rule == "ends":
        return el.text_ends()
    if rule == "nodes":
        return el.text_nodes()
    if rule == "raw":
        return el.text()
    if rule == "inner":
        return el.inner_text()
    return " ".join(el.rendered_lines()) if rule == "rendered_inline" else el.rendered()


def _app_state(doc) -> str:
    for body in script_texts(doc):
        if site.APP_STATE_MARKER in body:
            return body
    return ""


def _footer(doc):
    footer = doc.find(with_class(site.FOOTER_CLASS, "div"))
    return footer is not None, (footer.text() if footer is not None else None)


# Each card field is the first descendant of the card that matches its selector.
_CARD_SELECTORS = {
    **{name: with_class(cls) for name, cls in site.CARD_TEXT_FIELDS},
    "title": with_exact_class(site.CARD_TITLE_EXACT),
    "pro": with_attr("span", "data-test", "pros"),
    "con": with_attr("span", "data-test", "cons"),
    "icon_container": with_class(site.CARD_ICON_CONTAINER),
}
_CARD_TEXT_NAMES = [name for name in _CARD_SELECTORS if name != "icon_container"]


def review_fields(html: str, url: str | None = None, light: bool = False) -> dict:
    """Review page fields. ``light`` keeps what page outcomes need (cards with their
    icons, the verdict error and the footer) and leaves card text and the state NULL."""
    doc = parse(html)
    page_lists = {name: [] for name in site.VERDICT_COLUMNS}
    page_error = None
    cards = []
    for card in doc.find_all(with_class(site.CARD_CLASS)):
        if light:
            container = card.find(with_class(site.CARD_ICON_CONTAINER))
            fields = dict.fromkeys(_CARD_TEXT_NAMES)
        else:
            found = card.find_each(_CARD_SELECTORS)
            fields = {name: _text_or_none(found[name]) for name in _CARD_TEXT_NAMES}
            container = found["icon_container"]
        icons = []
        if container is None:
            page_error = page_error or "missing_icon_container"
        else:
            for idx, svg in enumerate(container.find_all(tag_is("svg"))):
                first = None
                for verdict, test in _VERDICT_TESTS:
                    if svg.find(test) is not None:
                        first = first or verdict
                        # Page-wide lists take every passing test, in test order.
                        if idx < len(site.VERDICT_COLUMNS):
                            page_lists[site.VERDICT_COLUMNS[idx]].append(verdict)
                        else:
                            page_error = page_error or "icon_index_out_of_range"
                icons.append(first)
        fields["has_icon_container"] = container is not None
        fields["icons"] = icons
        cards.append(fields)
    footer_found, footer_text = _footer(doc)
    return {
        "cards": cards,
        "page_recommend": page_lists["recommend"],
        "page_ceo_approval": page_lists["ceo_approval"],
        "page_business_outlook": page_lists["business_outlook"],
        "page_verdict_error": page_error,
        "app_state": None if light else _app_state(doc),
        "footer_found": footer_found,
        "footer_text": footer_text,
        "parse_error": None,
    }


STATE_PAGE_TYPE = _struct(("app_state", S), ("parse_error", S))


def state_fields(html: str, url: str | None = None) -> dict:
    """Only the page state script, for jobs that read nothing else from a review page."""
    return {"app_state": _app_state(parse(html)), "parse_error": None}


RENDERED_CARD_TYPE = _struct(
    ("rating", S), ("title", S), ("date", S), ("employee", S), ("employee_details", S),
    ("location", S), ("pro", S), ("con", S),
)
REVIEW_RENDER_TYPE = _struct(("cards", _arr(RENDERED_CARD_TYPE)), ("parse_error", S))


def review_rendered_fields(html: str, url: str | None = None) -> dict:
    """Card text as a browser displays it (``innerText`` rules, default element styles)."""
    doc = parse(html)
    cards = []
    for card in doc.find_all(with_class(site.CARD_CLASS)):
        found = card.find_each(_CARD_SELECTORS)
        cards.append({name: _text_or_none(found[name], "inner") for name in _CARD_TEXT_NAMES})
    return {"cards": cards, "parse_error": None}


# ---------------------------------------------------------------------------------
# Salary pages
# ---------------------------------------------------------------------------------
SALARY_ROW_TYPE = _struct(
    ("has_title_cell", BooleanType()), ("has_pay_cell", BooleanType()), ("job_title", S),
    ("total_pay", S), ("detail", S),
)
SALARY_PAGE_TYPE = _struct(("rows", _arr(SALARY_ROW_TYPE)), ("total_text", S), ("parse_error", S))


def salary_fields(html: str, url: str | None = None, light: bool = False) -> dict:
    """Salary page fields. ``light`` keeps the cell checks, pay details and total text
    that outcomes and page counts need, and leaves job titles and totals NULL."""
    doc = parse(html)
    rows = []
    for row in doc.find_all(with_class(site.SALARY_ROW_CLASS, "tr")):
        title_cell = row.find(with_attr("td", "data-testid", site.SALARY_TITLE_CELL))
        pay_cell = row.find(with_attr("td", "data-testid", site.SALARY_PAY_CELL))
        title = total = detail = None
        if title_cell is not None and not light:
            title = _text_or_none(title_cell.find(tag_is("a")), "nodes")
        if pay_cell is not None:
            if not light:
                total = _text_or_none(pay_cell.find(with_class(site.SALARY_TOTAL_CLASS, "p")), "nodes")
            detail = _text_or_none(pay_cell.find(with_class(site.SALARY_DETAIL_CLASS, "p")), "nodes")
        rows.append({
            "has_title_cell": title_cell is not None, "has_pay_cell": pay_cell is not None,
            "job_title": title, "total_pay": total, "detail": detail,
        })
    total_text = None
    navs = doc.find_all(tag_is("nav"))
    if navs:
        last = navs[-1]
        siblings = last.parent.child_elements()
        later = [el for el in siblings if el.order > last.order and el.tag == "p"]
        if later:
            total_text = later[0].text()
    return {"rows": rows, "total_text": total_text, "parse_error": None}


# ---------------------------------------------------------------------------------
# Interview pages
# ---------------------------------------------------------------------------------
INTERVIEW_ROW_TYPE = _struct(("title", S), ("application", S), ("interview", S), ("question", S))
INTERVIEW_PAGE_TYPE = _struct(
    ("list_found", BooleanType()),
    ("rows", _arr(INTERVIEW_ROW_TYPE)),
    ("outer_rows", _arr(INTERVIEW_ROW_TYPE)),
    ("footer_found", BooleanType()),
    ("footer_text", S),
    ("parse_error", S),
)


def _strong_with_text(text: str, exact_class: str | None = None):
    def pred(el):
        if el.tag != "strong" or el.string != text:
            return False
        return exact_class is None or el.class_is(exact_class)
    return pred


def _interview_row(doc, row, inside_row: bool) -> dict:
    title = _text_or_none(row.find(with_attr("h2", "data-test")), "nodes")
    app = row.find(lambda el: el.tag == "div" and "data-test" in el.attrs and site.INTERVIEW_APPLICATION_CLASS in el.classes)
    application = _text_or_none(app, "nodes")
    if inside_row:
        members = list(row.descendants())

        def following(start, pred=None):
            for el in members:
                if el.order > start.order and (pred is None or pred(el)):
                    return el
            return None
    else:
        def following(start, pred=None):
            return doc.next_element_after(start, pred)

    interview = None
    strong = row.find(_strong_with_text(site.INTERVIEW_HEADING))
    if strong is not None:
        interview = _text_or_none(following(strong, tag_is("p")), "nodes")
    question = None
    strong_q = row.find(_strong_with_text(site.QUESTIONS_HEADING, site.QUESTIONS_HEADING_CLASS))
    if strong_q is not None:
        question = _text_or_none(following(strong_q), "nodes")
    return {
        "title": title, "application": application, "interview": interview,
        "question": question if question else site.NOT_PROVIDED,
    }


def interview_fields(html: str, url: str | None = None, light: bool = False) -> dict:
    """Interview page fields. ``light`` keeps the list check and the footer, with no rows."""
    doc = parse(html)
    listing = doc.find(with_attr("div", "data-test", site.INTERVIEW_LIST_TEST))
    rows, outer = [], []
    if listing is not None and not light:
        all_rows = listing.find_all(with_class(site.INTERVIEW_ROW_CLASS, "div"))
        rows = [_interview_row(doc, r, inside_row=False) for r in all_rows]
        members = set(id(r) for r in all_rows)
        for r in all_rows:
            p, nested = r.parent, False
            while p is not None and p is not listing:
                if id(p) in members:
                    nested = True
                    break
                p = p.parent
            if not nested:
                outer.append(_interview_row(doc, r, inside_row=True))
    found, footer_text = _footer(doc)
    return {
        "list_found": listing is not None, "rows": rows, "outer_rows": outer,
        "footer_found": found, "footer_text": footer_text, "parse_error": None,
    }


# ---------------------------------------------------------------------------------
# Benefits index and filtered benefits pages
# ---------------------------------------------------------------------------------
BENEFITS_PAGE_TYPE = _struct(
    ("countries", _arr(S)),
    ("status_values", _arr(S)),
    ("rating_block_found", BooleanType()),
    ("rating_strong_found", BooleanType()),
    ("rating", S),
    ("number_of_ratings", S),
    ("parse_error", S),
)


def benefits_fields(html: str, url: str | None = None) -> dict:
    """Benefits page fields: country labels, status options, the rating block and rating count."""
    doc = parse(html)
    countries = []
    location = doc.find(with_attr("div", "aria-label", site.BENEFIT_LOCATION_LABEL))
    if location is not None:
        countries = [el.text_nodes().replace(" ", "-")
                     for el in location.find_all(with_class(site.BENEFIT_COUNTRY_CLASS, "span"))]
    statuses = []
    select = doc.find(with_attr("select", "data-test", site.BENEFIT_STATUS_SELECT_TEST))
    if select is not None:
        statuses = [opt.attrs.get("value") for opt in select.find_all(tag_is("option"))]
    block = doc.find(with_attr("div", "data-test", site.BENEFIT_RATING_TEST))
    strong = block.find(tag_is("strong")) if block is not None else None
    count = doc.find(with_exact_class(site.BENEFIT_COUNT_CLASS_EXACT, "div"))
    return {
        "countries": countries,
        "status_values": statuses,
        "rating_block_found": block is not None,
        "rating_strong_found": strong is not None,
        "rating": strong.text() if strong is not None else None,
        "number_of_ratings": _text_or_none(count, "nodes"),
        "parse_error": None,
    }


# ---------------------------------------------------------------------------------
# Diversity dialogs
# ---------------------------------------------------------------------------------
DIVERSITY_PAGE_TYPE = _struct(
    ("dialog_found", BooleanType()), ("title", S), ("overall_rating", S),
    ("percentages", _arr(S)), ("bars", _arr(S)), ("parse_error", S),
)


def _rendered_inline(el):
    if el is None:
        return None
    return " ".join(" ".join(el.rendered_lines()).split())


def diversity_fields(html: str, url: str | None = None) -> dict:
    """Diversity dialog fields: title, rating, percentages and category rating bars, as rendered."""
    doc = parse(html)
    dialog = doc.find(with_class(site.DIALOG_CLASS))
    title = rating = None
    percentages, bars = [], []
    if dialog is not None:
        title = _rendered_inline(dialog.find(with_classes(*site.DIALOG_TITLE)))
        rating = _rendered_inline(dialog.find(with_classes(*site.DIALOG_RATING)))
        percentages = [_rendered_inline(el) + "%" for el in dialog.find_all(with_classes(*site.DIALOG_PERCENT))]
        bars = [_rendered_inline(el) for el in dialog.find_all(with_classes(*site.DIALOG_BAR))]
    return {
        "dialog_found": dialog is not None, "title": title, "overall_rating": rating,
        "percentages": percentages, "bars": bars, "parse_error": None,
    }


# ---------------------------------------------------------------------------------
# Directory listings and overview lookups
# ---------------------------------------------------------------------------------
DIRECTORY_PAGE_TYPE = _struct(("explore_found", BooleanType()), ("links", _arr(S)), ("parse_error", S))


def _absolute(base: str | None, href: str | None) -> str | None:
    """``href`` resolved against the page URL; a link that cannot be resolved stays as written."""
    if href is None:
        return None
    try:
        return urljoin(base or "", href)
    except ValueError:
        return href


def directory_fields(html: str, url: str | None = None) -> dict:
    """Directory page fields: whether the listing is shown, and every company link made absolute."""
    doc = parse(html)
    explore = doc.find(lambda el: el.attrs.get("id") == site.DIRECTORY_REQUIRED_ID)
    links = []
    for a in doc.find_all(with_attr("a", "data-test", site.DIRECTORY_ANCHOR_TEST)):
        links.append(_absolute(url, a.attrs.get("href")))
    return {"explore_found": explore is not None, "links": links, "parse_error": None}


OVERVIEW_PAGE_TYPE = _struct(("details_found", BooleanType()), ("lines", _arr(S)), ("parse_error", S))


def overview_fields(html: str, url: str | None = None) -> dict:
    """Overview lookup fields: whether the employer details list is present, and its rendered lines."""
    doc = parse(html)
    details = doc.find(with_class(site.OVERVIEW_DETAILS_CLASS))
    return {
        "details_found": details is not None,
        "lines": details.rendered_lines() if details is not None else [],
        "parse_error": None,
    }


# Everything a page pass can produce, by name: (function, struct type).
PAGE_PASSES = {
    "reviews": (review_fields, REVIEW_PAGE_TYPE),
    "review_render": (review_rendered_fields, REVIEW_RENDER_TYPE),
    "review_state": (state_fields, STATE_PAGE_TYPE),
    "salaries": (salary_fields, SALARY_PAGE_TYPE),
    "interviews": (interview_fields, INTERVIEW_PAGE_TYPE),
    "benefits": (benefits_fields, BENEFITS_PAGE_TYPE),
    "diversity": (diversity_fields, DIVERSITY_PAGE_TYPE),
    "directory": (directory_fields, DIRECTORY_PAGE_TYPE),
    "overview": (overview_fields, OVERVIEW_PAGE_TYPE),
}


# One struct with a slot per section, filled only for the page's own section. Jobs that
# look at every captured page (such as outcome classification) read the page body once.
ANY_SECTION_TYPE = _struct(*[(name, t) for name, (_, t) in PAGE_PASSES.items() if name not in ("review_render", "review_state")])


_LIGHT_SECTIONS = {"reviews": review_fields, "salaries": salary_fields, "interviews": interview_fields}


def _section_or_failure(section: str, extract, html: str, url: str | None) -> dict:
    """The section's fields, or an all-NULL struct whose ``parse_error`` says the page failed."""
    try:
        return extract(html, url)
    except Exception:
        return {name: None for name in PAGE_PASSES[section][1].names} | {"parse_error": "unexpected"}


def any_section_fields(html: str, url: str | None = None, section: str | None = None) -> dict:
    """The fields of the page's own section, each other section left NULL."""
    out = {name: None for name in ANY_SECTION_TYPE.names}
    if section in out:
        out[section] = _section_or_failure(section, PAGE_PASSES[section][0], html, url)
    return out


def outcome_section_fields(html: str, url: str | None = None, section: str | None = None) -> dict:
    """As ``any_section_fields``, but only what page outcomes, totals and benefit
    options need: flags, counts, footers and option lists, without record text."""
    out = {name: None for name in ANY_SECTION_TYPE.names}
    if section in _LIGHT_SECTIONS:
        light = _LIGHT_SECTIONS[section]
        out[section] = _section_or_failure(section, lambda h, u: light(h, u, light=True), html, url)
    elif section in out:
        out[section] = _section_or_failure(section, PAGE_PASSES[section][0], html, url)
    return out


PAGE_PASSES["any"] = (any_section_fields, ANY_SECTION_TYPE)
PAGE_PASSES["any_outcomes"] = (outcome_section_fields, ANY_SECTION_TYPE)
