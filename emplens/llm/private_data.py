"""Finding and masking personal data in documents with built-in column expressions.

Regular expressions propose spans. Checksums confirm card numbers (Luhn) and bank accounts
(mod 97), and words near a span raise the score of patterns that prove little alone, such as
a row of digits near "phone" or a random string after "password".

Patterns use possessive repetition throughout: it matches the same text here, takes time in
proportion to the text, and needs no stack however long a match is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.tables import documents

#: A span is personal data from this score on.
LEAST_SCORE = 0.5
#: Characters just before a span that are searched for its label.
LABEL_CHARS = 24
#: Characters on each side of a span, or of the list it stands in, that are searched for words near it.
NEARBY_CHARS = 80
#: Entries of a list that are worked through in one go.
BLOCK = 100
#: Characters in each piece of a text that is masked.
PIECE = 64
#: What may stand between the items of a list.
_BETWEEN_ITEMS = r"(?i)^[^\p{L}]{0,16}+(?:(?:and|or)[^\p{L}]{1,8}+)?$"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """14 to 19 digits whose weighted sum, every second one doubled from the right, divides by 10."""
    digits = _digits(found)
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    right_length = F.length(digits).between(14, 19)
    return right_length & (F.when(right_length, F.aggregate(weighted, F.lit(0), lambda a, d: a + d)) % 10 == 0)


def _mod_97(found: Column) -> Column:
    """A bank account number that leaves 1 when its country and check digits move to the end and letters count from 10."""
    account = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4))), "")
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(turned, F.lit(0), lambda rest, c: (
        rest * F.when(c < "A", 10).otherwise(100) + value(c)) % 97) == 1


def _octets(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                    & (F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a cheap test for texts that may hold it, and how spans are scored."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column] = lambda found: F.lit(True)
    score: float = 1.0
    label: str = ""
    nearby: str = ""


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]", _octets),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda found: F.length(_digits(found)).between(10, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", _mod_97),
    Kind("key", r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", "AKIA"),
    Kind("secret", r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+",
         r"(?i)passw|token|secret|api.?key", score=0.2, label=r"(?:passw(?:or)?d|pwd|token|secret|api.?key)\W{1,4}$"),
    Kind("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]{3}-[0-9]{2}-[0-9]{4}",
         score=0.3, nearby=r"ssns?|social[^a-z]+security"),
    Kind("local_phone", r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
         "[0-9]{3}[ .-][0-9]{4}", score=0.3, nearby="tel|(?:tele|cell|mobile|smart)?phones?|call|fax|mobile|cell|cellular"),
)
#: Kinds whose spans every caller can count on.
BASE_KINDS = ("email", "ip", "card", "phone")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each entry joined with all entries before it; ``join`` must be associative.

    Every step copies the list it adds to, so lists grow only within blocks.
    """
    def grown(block: Column) -> Column:
        return F.aggregate(F.slice(block, F.lit(2), F.size(block)), F.slice(block, 1, 1), lambda done, value: F.concat(
            done, F.array(join(F.element_at(done, -1), value))))

    def joined(blocks: Column) -> Column:
        totals = grown(F.transform(blocks, lambda block: F.try_element_at(block, F.lit(-1))))
        return _with(totals, lambda total: F.flatten(F.transform(blocks, lambda block, i: F.when(i == 0, block).otherwise(
            F.transform(block, lambda value: join(F.get(total, i - 1), value))))))

    def cut(entries: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(entries), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: grown(F.slice(entries, start, F.lit(BLOCK))))

    return _with(values, lambda entries: _with(cut(entries), joined))


def _nearby(between: Column) -> Column:
    """The lower-case text around each match, given what lies between matches; items of one list share what surrounds the list."""
    gaps = F.transform(between, lambda gap: F.when(gap.rlike(_BETWEEN_ITEMS), "").otherwise(F.concat(F.lit(" "), F.lower(gap), F.lit(" "))))
    matches, width = F.size(between) - 1, F.lit(NEARBY_CHARS)

    def around(gaps: Column) -> Column:
        before = _running(F.transform(gaps, lambda gap: F.right(gap, width)), lambda text, gap: F.right(F.concat(text, gap), width))
        after = _running(F.reverse(F.transform(gaps, lambda gap: F.left(gap, width))), lambda text, gap: F.left(F.concat(gap, text), width))
        return F.zip_with(F.slice(before, F.lit(1), matches), F.slice(F.reverse(after), F.lit(2), matches), lambda a, b: F.concat(a, b))

    return _with(gaps, around)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """The confirmed matches of one kind: start, place of the kind, name and end, in code points."""
    def score(item: Column) -> Column:
        told = F.lit(False)
        if kind.label:
            told = F.lower(F.right(F.concat(item["last"], item["gap"]), F.lit(LABEL_CHARS))).rlike(kind.label)
        if kind.nearby:
            told = told | item["nearby"].rlike(f"[^a-z](?:{kind.nearby})[^a-z]")
        return F.lit(kind.score) + F.when(told, 0.5).otherwise(0.0)

    def confirmed(parts: Column) -> Column:
        between, found = parts["between"], parts["found"]
        items = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        # The text alternates between what no match covers and matches, so lengths add up to places.
        ends = _running(F.transform(items, lambda item: F.length(item["gap"]) + F.length(item["match"])), lambda a, b: a + b)
        items = F.zip_with(items, ends, lambda item, end: item.withField("end", end))
        if kind.label:
            last = F.slice(F.concat(F.array(F.lit("")), found), F.lit(1), F.size(found))
            items = F.zip_with(items, last, lambda item, match: item.withField("last", match))
        if kind.nearby:
            items = F.zip_with(items, _nearby(between), lambda item, words: item.withField("nearby", words))
        return F.transform(F.filter(items, lambda item: kind.valid(item["match"]) & (score(item) >= LEAST_SCORE)), lambda item: F.struct(
            (item["end"] - F.length(item["match"])).alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), item["end"].alias("end")))

    parts = F.struct(F.split(text, kind.pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(kind.hint), _with(parts, confirmed)).otherwise(F.array().cast(
        "array<struct<start:int,order:int,kind:string,end:int>>"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Add an array ``spans_<kind>`` for every kind to ``docs`` (``text``; null: empty).

    Each span holds ``start``, ``order`` (place of its kind), ``kind`` and ``end``, in code points, end
    exclusive. Spans of one kind don't overlap; those of different kinds may.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({f"spans_{kind.name}": _spans(text, order, kind) for order, kind in enumerate(KINDS)})


def joined_spans(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans of these kinds in text order, comma-joined."""
    spans = F.array_sort(F.concat(*(F.col(f"spans_{kind}") for kind in kinds)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_private_data(docs: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets; of overlapping spans, the first names the whole.

    A null text stays null; all columns stay.
    """
    # Whole rows travel as one struct, so that no column of theirs can clash with the spans.
    found = find_private_data(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    spans = F.array_sort(F.concat(*(F.col(f"spans_{kind.name}") for kind in KINDS)))
    # Places in a long text are counted from its start each time, so passages are cut from short pieces of it.
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0))
    parts = F.struct(spans.alias("spans"), pieces.alias("pieces"), F.length("text").alias("length"))
    any_found = sum((F.size(f"spans_{kind.name}") for kind in KINDS), F.lit(0)) > 0
    text = F.when(any_found, _with(parts, _masked)).otherwise(F.col("text"))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _passage(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, from its pieces of equal length."""
    first = F.floor(start / PIECE).cast("int")
    touched = F.slice(pieces, first + 1, F.ceil(end / PIECE).cast("int") - first)
    return F.substr(F.array_join(touched, ""), start - first * PIECE + 1, end - start)


def _masked(parts: Column) -> Column:
    """The text of ``parts`` with every group of overlapping spans replaced by the first one's kind."""
    def replaced(covered: Column) -> Column:
        # Where the spans before each one end; a span that starts earlier belongs to them.
        before = F.slice(F.concat(F.array(F.lit(0)), covered), F.lit(1), F.size(covered))
        firsts = F.filter(F.zip_with(parts["spans"], before, lambda span, at: span.withField("at", at)), lambda span: span["start"] >= span["at"])
        texts = F.transform(firsts, lambda span: F.concat(
            _passage(parts["pieces"], span["at"], span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.concat(F.array_join(texts, ""), _passage(parts["pieces"], F.element_at(covered, -1), parts["length"]))

    return _with(_running(F.transform(parts["spans"], lambda span: span["end"]), lambda a, b: F.greatest(a, b)), replaced)


def located_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_data(documents(spark, root).select("doc_id", "text"))
    counts = [F.size(f"spans_{kind}").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
                        joined_spans(tuple(kind.name for kind in KINDS)).alias("spans"))
