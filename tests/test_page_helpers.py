"""Per-page helpers that run inside tasks, tested directly in Python."""

from __future__ import annotations

from html import escape

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from emplens.functions import page_fields as PF
from emplens.functions.arrow_pass import STEP_PAGES, _steps
from emplens.functions.html_tree import parse

from . import pages as P


def test_unresolvable_links_stay_as_written():
    assert PF._absolute("https://a.example/x/y", "/Reviews/A.htm") == "https://a.example/Reviews/A.htm"
    assert PF._absolute("https://a.example/x/y", "http://[broken") == "http://[broken"
    assert PF._absolute("https://a.example/x/y", None) is None


def test_a_failing_section_is_marked_inside_its_struct(monkeypatch):
    def broken(html, url=None):
        raise ValueError("made-up failure for the test")

    monkeypatch.setitem(PF.PAGE_PASSES, "salaries", (broken, PF.SALARY_PAGE_TYPE))
    out = PF.any_section_fields("<p>x</p>", "u", "salaries")
    assert out["salaries"]["parse_error"] == "unexpected" and out["salaries"]["rows"] is None
    assert all(out[name] is None for name in out if name != "salaries")


def test_tolerant_tree_on_broken_markup():
    doc = parse('<div class="a"><p>one<br>two</div><span>&amp; three</b> <!-- c --> four'
                '<script>if (a < b) { x = "</p>"; }</script>')
    div = doc.find(lambda el: el.tag == "div")
    assert div.text() == "onetwo"
    assert doc.find(lambda el: el.tag == "span").text_ends() == "& three  four"
    assert 'x = "</p>"' in "".join(doc.find(lambda el: el.tag == "script").children)


TEXT = st.lists(st.sampled_from(list("ab &<>\"'\n\t \u00e9\u682a") + ["  ", "&amp;", "\u200b"]), max_size=12).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=0, max_size=6))
def test_card_text_round_trips_through_the_page_pass(cards):
    # Made-up card texts, escaped into markup; the pass must give back each text with its ends stripped.
    html = P.review_page([P.card(rating=escape(r), title=escape(t), pro=escape(p), con=escape(c), icons=[P.APPROVE])
                          for r, t, p, c in cards])
    got = PF.review_fields(html)["cards"]
    assert [(g["rating"], g["title"], g["pro"], g["con"]) for g in got] == \
        [tuple(x.strip() for x in card) for card in cards]


DETAIL = st.lists(st.sampled_from(["Acme", " ", "\n", "10000+", "Employees", "<b>x</b>", "&amp;", "\t"]), max_size=6).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(DETAIL, max_size=8))
def test_overview_lines_are_collapsed_non_empty_items(items):
    # Made-up employer detail items; each list item renders as one line, blank lines dropped.
    html = ('<ul class="employer-overview__employer-overview-module__employerDetails">'
            + "".join(f"<li>{item}</li>" for item in items) + "</ul>")
    lines = PF.overview_fields(html)["lines"]
    expected = []
    for item in items:
        text = " ".join(parse(f"<li>{item}</li>").text().split())
        if text:
            expected.append(text)
    assert lines == expected


def test_pages_are_parsed_in_small_steps():
    batches = [pa.RecordBatch.from_pydict({"page_id": list(range(n))}) for n in (5 * STEP_PAGES + 1, 0, 3)]
    steps = list(_steps(iter(batches)))
    assert max(step.num_rows for step in steps) == STEP_PAGES
    assert [i for step in steps for i in step.column(0).to_pylist()] == [i for batch in batches for i in batch.column(0).to_pylist()]
