"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Each kind has a pattern, a check of the matched string, and words that make a match likelier when
they stand shortly before it. Matches of a kind are leftmost and do not overlap. A match that
fails its check may have swallowed a number together with its neighbours; the numbers inside it are
then checked one by one. All work is done by built-in expressions, row by row.

The patterns match what plain ones would, but use possessive repetition and start only at the
beginning of a run of characters (or where the last match ended), so that a very long run of
letters or digits is scanned once and not once from each of its characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import running_totals

CONTEXT_CHARS = 40
PLACES = "array<struct<start:bigint,end:bigint>>"
# Card numbers as written: unbroken, or in the groups that cards show. A year starts no such group.
CARD_GROUPS = 5
CARD_SHAPE = (r"^(?:[0-9]{13,19}|(?!19|20)[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?"
              r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{4}(?:[ -][0-9]{3}){3}"
              r"|[0-9]{6}[ -][0-9]{13})$")
# The start of a longer match: up to an IP address, or else all whole groups up to 15 digits.
PHONE_START = (r"^\+[0-9](?:(?:[ ().-]*[0-9]){8,14}?"
               r"(?=[ ()-]+[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]))"
               r"|(?:[ ().-]*[0-9]){8,14}(?![0-9]))")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. `score` is that of a match without context."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    score: float
    needs: str = ""  # a string without which no text can hold a match
    # Where numbers of this kind stand inside a match that failed: an array of start and end.
    inside: Callable[[Column], Column] | None = None


def _empty(kind: str) -> Column:
    return F.array().cast(kind)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    """Every dot-separated part is 255 at most, however many leading zeros it has."""
    parts = F.transform(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def _card_number(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _cards_inside(match: Column) -> Column:
    """Card numbers among the groups of digits of a match; overlapping ones count as one."""
    def from_group(parts: Column, ends: Column, i: Column) -> Column:
        written = F.transform(F.sequence(F.lit(CARD_GROUPS), F.lit(1)), lambda n: F.array_join(
            F.slice(parts, 2 * i + 1, 2 * n - 1), ""))
        valid = F.filter(written, lambda w: w.rlike(CARD_SHAPE) & _card_number(w))
        longest = F.get(valid, F.lit(0))
        start = F.get(ends, 2 * i) - F.length(F.get(parts, 2 * i))
        return F.struct(start.alias("start"), (start + F.length(longest)).alias("end"))

    def found(parts: Column, ends: Column) -> Column:
        groups = F.sequence(F.lit(0), F.floor(F.size(parts) / 2).cast("int"))
        cards = F.filter(F.transform(groups, lambda i: from_group(parts, ends, i)),
                         lambda c: c["end"].isNotNull())
        return F.aggregate(cards, _empty(PLACES), lambda done, c: _with(
            F.get(done, F.size(done) - 1), lambda last: F.when(
                c["start"] < last["end"], F.concat(
                    F.slice(done, 1, F.size(done) - 1),
                    F.array(F.struct(last["start"].alias("start"),
                                     F.greatest(last["end"], c["end"]).alias("end")))))
            .otherwise(F.concat(done, F.array(c)))))

    # Groups of digits and what separates them, in turn.
    return F.when(F.length(match) > 13, _with(
        F.regexp_extract_all(match, F.lit("[0-9]+|[^0-9]+"), F.lit(0)), lambda parts: _with(
            F.transform(parts, lambda p: F.length(p)), lambda sizes: _with(
                running_totals(sizes), lambda ends: found(parts, ends)))))


def _phone_inside(match: Column) -> Column:
    """The phone number at the start of a match that goes on with other numbers."""
    size = F.length(F.regexp_extract(match, PHONE_START, 0)).cast("bigint")
    return _with(size, lambda end: F.when(end > 0, F.array(F.struct(
        F.lit(0).cast("bigint").alias("start"), end.alias("end")))))


def _iban(match: Column) -> Column:
    """The account number, country and check digits moved to the end, is 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 60), F.substring(plain, 1, 4))
    value = F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c == "", rest).when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise(
        (rest * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (value == 1)


KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), r"mail|contact|write", 0.8, "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         _small_parts, r"\bip\b|address|server|host", 0.6, "."),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++",
         _card_number, r"card|visa|credit|payment", 0.7, inside=_cards_inside),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), r"phone|call|tel|mobile", 0.7, "+",
         _phone_inside),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                 r"(?![A-Za-z0-9])",
         _iban, r"iban|account|bank", 0.7),
)


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    if kind.needs:
        found = F.when(F.contains(text, F.lit(kind.needs)), found)
    return F.coalesce(found, _empty("array<string>"))


def _inside(match: Column, kind: Kind) -> Column:
    """Where numbers of the kind stand inside a match that failed; none in a valid one."""
    return F.coalesce(F.when(~kind.valid(match), kind.inside(match)), _empty(PLACES))


def add_spans(rows: DataFrame, text: str = "text", into: str = "spans",
              kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """`rows` with an array of kind, start, end and score, by kind as listed, then start.

    Numbers found inside a match that failed follow after all others, as kinds of their own:
    inner_card and inner_phone.
    Start and end (exclusive) count code points. The score is the kind's own, raised by 0.2 if a
    context word stands in the CONTEXT_CHARS characters before the match. A null or empty text
    has no spans. Other columns are kept; `into` is replaced if present.
    """
    names = [f"_{into}_{k.name}" for k in kinds]
    source = F.coalesce(F.col(text), F.lit(""))
    out = rows.withColumns({n: _matches(source, k) for n, k in zip(names, kinds)})
    # The text between matches; only texts that have a match are cut.
    out = out.withColumns({f"{n}_gaps": F.when(F.size(n) > 0, F.split(source, k.pattern))
                           for n, k in zip(names, kinds)})

    def ends(n: str) -> Column:
        return running_totals(F.transform(
            n, lambda m, i: F.length(F.get(f"{n}_gaps", i)) + F.length(m)))

    out = out.withColumns({f"{n}_ends": F.when(F.size(n) > 0, ends(n)) for n in names})

    def spans(n: str, k: Kind) -> Column:
        def span(m: Column, i: Column) -> Column:
            end = F.get(f"{n}_ends", i)
            near = F.lower(F.right(F.get(f"{n}_gaps", i), F.lit(CONTEXT_CHARS)))
            score = F.when(near.rlike(k.context), k.score + 0.2).otherwise(k.score)
            return F.struct(F.lit(k.name).alias("kind"), (end - F.length(m)).alias("start"),
                            end.alias("end"), score.alias("score"), k.valid(m).alias("valid"))

        kept = F.filter(F.transform(n, span), lambda s: s["valid"])
        return F.when(F.size(n) > 0, F.transform(kept, lambda s: F.struct(
            s["kind"], s["start"], s["end"], s["score"])))

    def inner(n: str, k: Kind) -> Column:
        def places(m: Column, i: Column) -> Column:
            begin = F.get(f"{n}_ends", i) - F.length(m)
            near = F.lower(F.right(F.get(f"{n}_gaps", i), F.lit(CONTEXT_CHARS)))
            score = F.when(near.rlike(k.context), k.score + 0.2).otherwise(k.score)
            return F.transform(_inside(m, k), lambda p: F.struct(
                F.lit(f"inner_{k.name}").alias("kind"), (begin + p["start"]).alias("start"),
                (begin + p["end"]).alias("end"), score.alias("score")))

        return F.when(F.size(n) > 0, F.flatten(F.transform(n, places)))

    none = _empty("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return out.withColumn(into, F.concat(*[
        F.coalesce(of(n, k), none) for of in (spans, inner) for n, k in zip(names, kinds)
        if of is spans or k.inside])).drop(
        *names, *[f"{n}_gaps" for n in names], *[f"{n}_ends" for n in names])


def redact(rows: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """`rows` with every confirmed match in `text` replaced by its kind in brackets: [EMAIL].

    The kinds are replaced one after the other, so a match inside an earlier one is already
    gone. A null text stays null.
    """
    for kind in kinds:
        rows = _redact_kind(rows, text, kind)
    return rows


def _redact_kind(rows: DataFrame, text: str, kind: Kind) -> DataFrame:
    label = f"[{kind.name.upper()}]"

    def failed(match: Column) -> Column:
        if not kind.inside:
            return match
        return _with(_inside(match, kind), lambda places: F.when(
            F.size(places) == 0, match).otherwise(F.concat(
                F.array_join(F.transform(places, lambda p, i: _with(
                    F.coalesce(F.get(places, i - 1)["end"], F.lit(0)), lambda done: F.concat(
                        F.substr(match, done.cast("int") + 1, (p["start"] - done).cast("int")),
                        F.lit(label)))), ""),
                F.substr(match, F.get(places, F.size(places) - 1)["end"].cast("int") + 1))))

    # A column of its own: within one expression the text would be searched again and again.
    matches = f"_{text}_matches"
    pieces = F.zip_with(F.split(text, kind.pattern), matches, lambda gap, m: F.concat(
        gap, F.when(m.isNull(), "").when(kind.valid(m), label).otherwise(failed(m))))
    return (rows.withColumn(matches, _matches(F.col(text), kind))
            .withColumn(text, F.when(F.size(matches) > 0, F.array_join(pieces, ""))
                        .otherwise(F.col(text))).drop(matches))
