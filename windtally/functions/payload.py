"""Sale payloads: strict JSON decoding with the sale defaults, and JSON encoding.

A payload is valid when, after dropping one leading byte-order mark (U+FEFF), it is strict JSON
for an object whose `id`, `make` and `year` fields are each absent, null, a string, a number or a
boolean. Decoding follows the producer's object mapper:

* an absent field gives the empty string,
* an explicit JSON null stays null,
* a string keeps its value unchanged (no trimming, case kept),
* a number or boolean gives its JSON text (2020 gives "2020"),
* any other field is ignored.

Of a field given twice the last value counts.

Parsing runs inside the JVM through Spark's variant type (`try_parse_json`), which rejects
trailing commas, single quotes and non-numeric numbers, and reports the type of every field, so
an object or array in a sale field is caught without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sale fields a payload may carry.
SALE_FIELDS = ("id", "make", "year")

# Reasons a payload is not a valid sale, in the order they are tested.
BAD_REASONS = ("null", "empty", "not_json", "not_object", "bad_field")

# Byte-order mark that some producers put before the JSON text.
BOM = "﻿"

# Characters up to U+0020; a payload made only of these is empty.
_BLANK_CLASS = "[\\x00-\\x20]"

# JSON's own white space: space, tab, line feed and carriage return.
_JSON_SPACE = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_bom(text: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def is_blank(text: Column) -> Column:
    """True for the empty string or text made only of characters up to U+0020."""
    return F.regexp_like(text, F.lit(f"\\A{_BLANK_CLASS}*\\z"))


def _top_level(body: Column) -> Column:
    """The payload without string values and without anything inside nested objects and lists.

    Strings go first, as they may hold brackets. Then the innermost brackets are removed as often as
    there are opening ones.
    """
    string = r'"(?:[^"\\]|\\.)*+"'
    plain = F.regexp_replace(body, rf"({string}\s*:)|{string}", "$1")  # field names stay
    inner = F.regexp_replace(plain, r"\A\s*\{|\}\s*\z", "")
    depth = F.length(inner) - F.length(F.translate(inner, "{[", ""))
    return F.when(depth == 0, inner).otherwise(F.aggregate(
        F.sequence(F.lit(1), depth), inner,
        lambda text, _: F.regexp_replace(text, r"\{[^{}\[\]]*\}|\[[^{}\[\]]*\]", "")))


def _number_text(body: Column, name: str, value: Column) -> Column:
    """A number as the payload spells it; of a field given twice, the last one counts."""
    spelled = F.regexp_extract_all(
        _top_level(body), F.lit(f'"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), 1)
    return F.coalesce(F.try_element_at(spelled, F.lit(-1)), value)


def _field(raw: Column, body: Column, name: str) -> tuple[Column, Column]:
    """(value, is_container) of one top-level field of a parsed object."""
    kind = F.schema_of_variant(raw)
    text = F.try_variant_get(raw, "$", "string")
    respelled = kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") | (text == "0")
    value = (F.when(raw.isNull(), F.lit(""))
             .when(respelled, _number_text(body, name, text))
             .otherwise(text))
    return value, F.coalesce(kind.rlike("^(OBJECT|ARRAY)<"), F.lit(False))


# The same rules for from_json as variant parsing has.
_STRICT = {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false",
           "allowNonNumericNumbers": "false"}
_FIELDS = "struct<" + ", ".join(f"{name}: variant" for name in SALE_FIELDS) + ">"


def decoded_payload(text: Column | str) -> Column:
    """Decode one payload column into a struct of id, make, year and reason.

    `reason` is null for a valid sale and otherwise the first of `BAD_REASONS` that applies;
    the sale fields are only meaningful when `reason` is null.
    """
    raw = _col(text)
    body = without_bom(raw)
    trimmed = F.btrim(body, F.lit(_JSON_SPACE))
    # Parsing stops after the first complete value. Inside a list and inside an object the payload
    # must end where its value ends; no text after it passes both.
    in_list, in_object = (F.concat(F.lit(start), body, F.lit(end))
                          for start, end in (("[", "]"), ('{"a":', "}")))
    parsed = F.try_parse_json(in_list)
    closed = F.try_parse_json(in_object).isNotNull()
    # Variants refuse objects that name a field twice. Those few payloads are read again with the
    # sale fields declared, where the last value counts.
    again = F.get(F.from_json(in_list, f"array<{_FIELDS}>", _STRICT), F.lit(0))
    closed_again = F.from_json(in_object, f"a {_FIELDS}", _STRICT)["a"].isNotNull()
    is_object = trimmed.startswith("{")
    fields = {name: _field(
        F.when(parsed.isNotNull(), F.try_variant_get(parsed, f"$[0].{name}", "variant"))
        .otherwise(again[name]), body, name) for name in SALE_FIELDS}
    bad_field = fields["id"][1] | fields["make"][1] | fields["year"][1]
    is_json = F.when(parsed.isNotNull(), closed).otherwise(
        is_object & again.isNotNull() & closed_again)
    reason = (
        F.when(raw.isNull(), F.lit("null"))
        .when(is_blank(raw), F.lit("empty"))
        .when(~is_json, F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(bad_field, F.lit("bad_field"))
    )
    return F.struct(*[fields[name][0].alias(name) for name in SALE_FIELDS], reason.alias("reason"))


# A plain object: texts without escapes, short numbers and booleans. Quantifiers are possessive, so a
# text is read once and a long one needs no stack.
_S = f"[{_JSON_SPACE}]*+"
_PLAIN_TEXT = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_FIELD = (rf"{_PLAIN_TEXT}{_S}:{_S}(?:{_PLAIN_TEXT}|-?(?:0|[1-9][0-9]{{0,17}}+)"
                rf"(?:\.[0-9]{{1,12}}+)?+|true|false){_S}")
_PLAIN_OBJECT = (rf"\A{BOM}?+{_S}\{{{_S}(?:{_PLAIN_FIELD}(?:,{_S}{_PLAIN_FIELD})*+)?+\}}{_S}\z")


def plain_payload(text: Column | str) -> Column:
    """Cut the sale fields out of a plain payload, as most are, without parsing it.

    Gives a struct of `plain`, the fields as `plain_id` and so on, and `rest`: the payload if it is
    not plain and so needs `decoded_payload`, which takes several times as long.
    """
    raw = _col(text)
    plain = F.coalesce(F.regexp_like(raw, F.lit(_PLAIN_OBJECT)), F.lit(False))
    # A field's name before a colon can't stand inside a text here. The last one counts.
    fields = [F.regexp_extract(
        raw, rf'(?s)\A.*"{name}"{_S}:{_S}"?+((?<=")[^"]*+|(?<!")[^,}}{_JSON_SPACE}]++)', 1)
        .alias(f"plain_{name}") for name in SALE_FIELDS]
    return F.struct(plain.alias("plain"), F.when(~plain, raw).alias("rest"), *fields)


def sale_json(id_: Column | str = "id", make: Column | str = "make",
              year: Column | str = "year") -> Column:
    """A sale as the JSON object {"id": ..., "make": ..., "year": ...}; nulls are written."""
    return F.to_json(
        F.struct(_col(id_).alias("id"), _col(make).alias("make"), _col(year).alias("year")),
        {"ignoreNullFields": "false"},
    )


def statistic_json(make: Column | str = "make", year: Column | str = "year",
                   quantity: Column | str = "quantity") -> Column:
    """A statistic as {"make": ..., "year": ..., "quantity": n}; nulls are written."""
    return F.to_json(
        F.struct(_col(make).alias("make"), _col(year).alias("year"),
                 _col(quantity).cast("bigint").alias("quantity")),
        {"ignoreNullFields": "false"},
    )
