"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a Spark column expression over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,score:double>>"
#: Characters before and after a span that are searched for context words, and what such a word adds to the score.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
#: Matches on either side of a span within which its context lies; these cover all context of the kinds that depend on it.
NEAR_MATCHES = 4
#: Score that a span of a kind that is not always kept needs.
LEAST_SCORE = 0.6

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_iban(found: Column) -> Column:
    """ISO 7064 mod 97-10: country and check digits go last, letters count from A = 10."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    rest = F.aggregate(
        F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise((r * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + value(c)) % 97)
    )
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``always`` keeps every confirmed span whatever its score."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True


#: In the order in which spans with the same start are listed. Patterns never backtrack into a repetition,
#: so runs of any length take linear time.
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True), 0.9, "mail|contact|write to",
    ),
    Kind(
        "ip",
        r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|address|host|server",
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda found: F.length(_digits(found)).between(14, 19) & F.call_function("luhn_check", _digits(found)), 0.7, "card|visa|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(10, 15), 0.7, "phone|tel|call|fax|mobil",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban, 0.9, "iban|account|konto|compte|cuenta", always=False,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
        lambda found: F.lit(True), 0.4, "phone|tel|call|fax|mobil", always=False,
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda found: F.lit(True), 0.5, "ssn|social security|tax", always=False,
    ),
)
#: Kinds whose spans :func:`find_spans` keeps without regard to their score.
BASE_KINDS = tuple(k.name for k in KINDS if k.always)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _blocks(values: Column) -> Column:
    """An array cut into about as many arrays as each of them is long.

    Steps that copy what they have gathered so far then stay cheap in texts with very many matches.
    """
    width = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), width), lambda i: i <= F.size(values))
    return F.transform(starts, lambda i: F.slice(values, i, width))


def _running(values: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """The values up to and with each one put together by ``combine``, which is associative and has ``start`` as its neutral value."""
    last = lambda array: F.element_at(array, -1)
    within = lambda block: F.aggregate(block, F.array(F.lit(start)), lambda sums, x: F.array_append(sums, combine(last(sums), x)))

    def joined(sums: Column) -> Column:
        before = F.aggregate(sums, F.array(F.lit(start)), lambda ends, block: F.array_append(ends, combine(last(ends), last(block))))
        shifted = lambda block, earlier: F.transform(F.slice(block, F.lit(2), F.size(block)), lambda x: combine(earlier, x))
        return F.flatten(F.zip_with(sums, F.slice(before, F.lit(1), F.size(sums)), shifted))

    return _let(values, lambda v: _let(F.transform(_blocks(v), within), joined))


def _proposed(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, from left to right."""

    def located(found: Column, gaps: Column) -> Column:
        """Ends add up from the matches and the gaps before them."""
        ends = _running(F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, gap: F.length(m) + F.length(gap)), lambda a, b: a + b, 0)
        spans = _let(ends, lambda e: F.transform(found, lambda m, i: F.struct(m.alias("found"), (e[i] - F.length(m)).alias("start"), e[i].alias("end"), i.alias("i"))))
        pieces = F.zip_with(gaps, found, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
        return _let(pieces, lambda p: F.transform(F.filter(spans, lambda s: kind.confirmed(s["found"])), lambda s: scored(s, gaps, p)))

    def scored(span: Column, gaps: Column, pieces: Column) -> Column:
        """Context is read from the pieces next to the span, never by its place in the whole text."""
        i = span["i"]
        first = F.greatest(i - NEAR_MATCHES, F.lit(0))
        before = F.concat(F.array_join(F.slice(pieces, first + 1, i - first), ""), gaps[i])
        after = F.array_join(F.slice(pieces, i + 2, F.lit(NEAR_MATCHES)), "")
        near = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))).rlike(rf"(?i)\b(?:{kind.context})")
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)).alias("score"),
        )

    none = F.array().cast(SPANS)
    gaps = F.split(text, kind.pattern, -1)
    return _let(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(_let(gaps, lambda g: located(found, g)).cast(SPANS)),
    )


def _without_overlaps(spans: Column) -> Column:
    """Sorted spans without those of other than base kinds that overlap a base span."""
    base = lambda s: s["kind"].isin(*BASE_KINDS)
    far = 2**31 - 1
    ends = _running(F.transform(spans, lambda s: F.when(base(s), s["end"]).otherwise(0)), F.greatest, 0)
    starts = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(base(s), s["start"]).otherwise(far))), F.least, far))
    free = lambda e, n: F.filter(spans, lambda s, i: base(s) | ((e[i] <= s["start"]) & (n[i] >= s["end"])))
    return _let(ends, lambda e: _let(starts, lambda n: free(e, n)))


def find_spans(text: Column) -> Column:
    """Spans of personal data, sorted by start, then kind: start, end (code points, end exclusive), kind and score.

    Spans of the base kinds (email, ip, card, phone) stay once their checks
    pass, even when they overlap; other kinds need :data:`LEAST_SCORE` and no
    overlap with a base span. A null or empty text has none.
    """
    found = F.filter(F.flatten(F.array(*(_proposed(text, k) for k in KINDS))), lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= LEAST_SCORE))
    place = {k.name: i for i, k in enumerate(KINDS)}
    order = lambda s: s["start"] * len(KINDS) + sum((F.when(s["kind"] == k, i).otherwise(0) for k, i in place.items()), F.lit(0))
    in_order = F.array_sort(found, lambda a, b: order(a) - order(b))
    none = F.array().cast(SPANS)
    return F.when(text.rlike("[0-9@]"), _let(in_order, lambda s: F.when(F.size(s) > 1, _without_overlaps(s)).otherwise(s))).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans share the first one's."""

    def replaced(part: Column, offset: Column) -> Callable[[Column, Column], Column]:
        """One more span of ``part``, which starts at ``offset`` in the text, added to what is done."""

        def add(so_far: Column, span: Column) -> Column:
            gap = F.substr(part, so_far["at"] - offset + 1, span["start"] - so_far["at"])
            kept = F.concat(so_far["done"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.struct(
                F.when(span["start"] >= so_far["at"], kept).otherwise(so_far["done"]).alias("done"),
                F.greatest(so_far["at"], span["end"]).alias("at"),
            )

        return add

    def next_block(so_far: Column, block: Column) -> Column:
        start = F.struct(F.lit("").alias("done"), so_far["at"].alias("at"))
        end = F.array_max(F.transform(block, lambda s: s["end"]))
        part = F.substr(text, so_far["at"] + 1, F.greatest(end - so_far["at"], F.lit(0)))
        done = _let(part, lambda p: F.aggregate(block, start, replaced(p, so_far["at"])))
        return _let(done, lambda d: F.struct(F.array_append(so_far["parts"], d["done"]).alias("parts"), d["at"].alias("at")))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    rebuilt = lambda s: F.aggregate(_blocks(s), start, next_block, lambda end: F.concat(F.array_join(end["parts"], ""), F.substr(text, end["at"] + 1)))
    return F.when(F.size(spans) > 0, _let(spans, rebuilt)).otherwise(text)
