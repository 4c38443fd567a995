"""A small document tree for one captured page, built on the standard library tokenizer.

Captured pages are imperfect: unclosed and void tags, stray end tags, entities,
comments and markup inside scripts. The tree follows forgiving rules: an end tag
closes the most recent open element of that name (and everything opened after
it); an end tag with no open match is ignored; void elements never hold children.
Script and style bodies are kept apart from the visible text, and comments are
kept only so that "the only text of an element" stays exact.

This runs inside Spark tasks, once per page; nothing here touches Spark.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
})
RAW_TEXT_TAGS = frozenset({"script", "style"})

# Elements that start a new line when a browser renders text.
BLOCK_TAGS = frozenset({
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "thead", "tfoot", "tr", "ul", "option", "select", "caption",
})
HIDDEN_TAGS = frozenset({"script", "style", "head", "title", "template", "noscript"})

_WS = re.compile(r"\s+")
# White space that CSS collapses in normal flow; no-break and other Unicode spaces are kept.
_CSS_WS = re.compile(r"[ \t\n\r\f]+")
_CSS_WS_CHARS = " \t\n\r\f"
# Elements whose rendered text sits in its own paragraph (a blank line before and after).
PARAGRAPH_TAGS = frozenset({"p"})
# Marks a forced line break while rendering; compared by identity, never equal to page text.
_BREAK = object()


class Comment(str):
    """A comment: not text, but still a child."""


class RawText(str):
    """Script or style body: not visible text."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "classes", "order")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", order: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        cls = attrs.get("class")
        self.classes = cls.split() if cls else []
        self.order = order

    # -- searching -------------------------------------------------------------
    def descendants(self):
        """Descendant elements in document order."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find(self, pred):
        for el in self.descendants():
            if pred(el):
                return el
        return None

    def find_all(self, pred) -> list:
        return [el for el in self.descendants() if pred(el)]

    def find_each(self, preds: dict) -> dict:
        """The first descendant matching each named predicate, in one walk of the subtree."""
        found = dict.fromkeys(preds)
        left = dict(preds)
        for el in self.descendants():
            for name, pred in list(left.items()):
                if pred(el):
                    found[name] = el
                    del left[name]
            if not left:
                break
        return found

    def child_elements(self) -> list:
        return [c for c in self.children if isinstance(c, Element)]

    # -- text ------------------------------------------------------------------
    def strings(self):
        """Visible text nodes in document order (no comments, scripts or styles)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    stack.append(iter(child.children))
                    break
                if type(child) is str:
                    yield child
            else:
                stack.pop()

    def text(self) -> str:
        """All text joined (the raw text rule)."""
        return "".join(self.strings())

    def text_ends(self) -> str:
        """All text joined, then stripped at both ends."""
        return self.text().strip()

    def text_nodes(self) -> str:
        """Each text node stripped, empty ones dropped, then joined with nothing."""
        return "".join(s.strip() for s in self.strings() if s.strip())

    @property
    def string(self):
        """The element's only text, looking through single-child wrappers; else None."""
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, Element):
                node = child
                continue
            return child if type(child) is str else None

    def rendered_lines(self) -> list[str]:
        """Text roughly as a browser shows it: one line per block, spaces collapsed."""
        lines: list[str] = []
        current: list[str] = []

        def flush():
            line = _WS.sub(" ", "".join(current)).strip()
            if line:
                lines.append(line)
            current.clear()

        def walk(node: Element):
            for child in node.children:
                if isinstance(child, Element):
                    if child.tag in HIDDEN_TAGS:
                        continue
                    if child.tag == "br":
                        flush()
                        continue
                    block = child.tag in BLOCK_TAGS
                    if block:
                        flush()
                    walk(child)
                    if block:
                        flush()
                elif type(child) is str:
                    current.append(child)

        walk(self)
        flush()
        return lines

    def rendered(self) -> str:
        return "\n".join(self.rendered_lines())

    def inner_text(self) -> str:
        """Text as a browser renders it for this element (the rules of ``innerText``).

        Runs of CSS white space collapse to one space and vanish at line edges; ``br``
        breaks the line; block elements start and end a line and paragraphs are set
        off by a blank line; hidden elements (scripts, styles, templates) give nothing.
        Styles are not known, so every element keeps its default display.
        """
        items: list = []  # text pieces, _BREAK for br, and ints: required line breaks

        def walk(node: Element):
            for child in node.children:
                if isinstance(child, Element):
                    if child.tag in HIDDEN_TAGS:
                        continue
                    if child.tag == "br":
                        items.append(_BREAK)
                        continue
                    breaks = 2 if child.tag in PARAGRAPH_TAGS else 1 if child.tag in BLOCK_TAGS else 0
                    if breaks:
                        items.append(breaks)
                    walk(child)
                    if breaks:
                        items.append(breaks)
                elif type(child) is str:
                    items.append(child)

        walk(self)
        # Consecutive text pieces form one run of inline text; collapse it and trim its edges.
        merged: list = []
        for item in items:
            if isinstance(item, str) and merged and isinstance(merged[-1], list):
                merged[-1].append(item)
            elif isinstance(item, str):
                merged.append([item])
            else:
                merged.append(item)
        out: list = []
        for i, item in enumerate(merged):
            if not isinstance(item, list):
                out.append(item)
                continue
            text = _CSS_WS.sub(" ", "".join(item)).strip(_CSS_WS_CHARS)
            next_to_break = (i > 0 and merged[i - 1] is _BREAK) or (i + 1 < len(merged) and merged[i + 1] is _BREAK)
            if text or next_to_break:
                out.append(text)
        # Drop break counts at the edges; a run of counts becomes its largest count of newlines.
        while out and isinstance(out[0], int):
            out.pop(0)
        while out and isinstance(out[-1], int):
            out.pop()
        pieces: list[str] = []
        run = 0
        for item in out:
            if isinstance(item, int):
                run = max(run, item)
                continue
            if run:
                pieces.append("\n" * run)
                run = 0
            pieces.append("\n" if item is _BREAK else item)
        return "".join(pieces)

    # -- matching helpers ------------------------------------------------------
    def has_class(self, name: str) -> bool:
        return name in self.classes

    def has_classes(self, names) -> bool:
        return all(n in self.classes for n in names)

    def class_is(self, exact: str) -> bool:
        """The class list, space-joined, equals ``exact`` (a single class also matches as a token)."""
        return " ".join(self.classes) == exact or (" " not in exact and exact in self.classes)


class Document(Element):
    """The root of a parsed page, with every element listed in document order."""

    __slots__ = ("elements",)

    def __init__(self):
        super().__init__("[document]", {}, None, -1)
        self.elements: list[Element] = []

    def next_element_after(self, el: Element, pred=None):
        """The first element after ``el`` in document order (its own descendants first)."""
        elements = self.elements
        for i in range(el.order + 1, len(elements)):
            if pred is None or pred(elements[i]):
                return elements[i]
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = Document()
        self.stack: list[Element] = [self.doc]
        self.open_count: dict[str, int] = {}

    def _append_text(self, data: str, kind=str):
        children = self.stack[-1].children
        if children and type(children[-1]) is kind and kind is not Comment:
            children[-1] = kind(children[-1] + data)
        else:
            children.append(kind(data) if kind is not str else data)

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1]
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        el = Element(tag, values, parent, len(self.doc.elements))
        self.doc.elements.append(el)
        parent.children.append(el)
        if tag in VOID_TAGS:
            return
        self.stack.append(el)
        self.open_count[tag] = self.open_count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.open_count.get(tag):
            return
        while len(self.stack) > 1:
            el = self.stack.pop()
            self.open_count[el.tag] -= 1
            if el.tag == tag:
                break

    def handle_data(self, data):
        if self.stack[-1].tag in RAW_TEXT_TAGS:
            self._append_text(data, RawText)
        else:
            self._append_text(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse(html: str) -> Document:
    """Parse one page into a tree; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.doc


# -- small predicate builders ----------------------------------------------------
def tag_is(name: str):
    """Elements with tag ``name``."""
    return lambda el: el.tag == name


def with_class(name: str, tag: str | None = None):
    """Elements carrying class ``name`` (of ``tag``, if given)."""
    return lambda el: (tag is None or el.tag == tag) and name in el.classes


def with_classes(tag: str, names):
    """``tag`` elements carrying every class in ``names``."""
    return lambda el: el.tag == tag and all(n in el.classes for n in names)


def with_exact_class(exact: str, tag: str | None = None):
    """Elements whose class list is exactly ``exact`` (of ``tag``, if given)."""
    return lambda el: (tag is None or el.tag == tag) and el.class_is(exact)


def with_attr(tag: str | None, name: str, value=None):
    """Element (of ``tag``, if given) with attribute ``name``; equal to ``value`` if given."""
    if value is None:
        return lambda el: (tag is None or el.tag == tag) and name in el.attrs
    return lambda el: (tag is None or el.tag == tag) and el.attrs.get(name) == value


def script_texts(doc: Document) -> list[str]:
    """Bodies of every script element, in document order."""
    out = []
    for el in doc.elements:
        if el.tag == "script":
            out.append("".join(c for c in el.children if isinstance(c, str) and not isinstance(c, Comment)))
    return out
