"""Document texts and HTML element extraction."""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def document_references(bill: Column | str, house_no: Column | str) -> dict[str, Column]:
    """Reference, invoice number and house-bill number of a house bill.

    ``'MB1'`` and 2 give ``'MB1 - 2'``, ``'HBL - MB1 - 2'`` and ``'MB1-HBL-2'``.
    """
    b, n = _c(bill), _c(house_no).cast("string")
    return {
        "reference": F.concat(b, F.lit(" - "), n),
        "invoice_no": F.concat(F.lit("HBL - "), b, F.lit(" - "), n),
        "house_bill": F.concat(b, F.lit("-HBL-"), n),
    }


def address_line(*parts: Column | str) -> Column:
    """Parts joined by single spaces; a NULL part counts as empty text."""
    return F.concat_ws(" ", *[F.coalesce(_c(p), F.lit("")) for p in parts])


def document_date(as_of) -> Column:
    """Invoice date printed as day/month/year."""
    return F.date_format(F.lit(as_of).cast("date"), "dd/MM/yyyy")


def _named_entities() -> Column:
    """Characters by the names of their references, as one constant map."""
    known = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'"}
    return F.from_json(F.lit(json.dumps(known)), "map<string,string>")


def decode_entities(col: Column | str) -> Column:
    """Text with its named and numeric character references decoded.

    Unknown names stay as they are.  Half of a UTF-16 pair is no character and gives U+FFFD.
    """
    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"\A(#?[0-9A-Za-z]+);", 1)
        rest = F.substring(part, F.length(name) + 2, F.length(part))
        code = (F.when(name.rlike(r"\A#[xX][0-9A-Fa-f]{1,6}\z"),
                       F.conv(F.substring(name, F.lit(3), F.length(name)), 16, 10))
                .when(name.rlike(r"\A#[0-9]{1,7}\z"), F.substring(name, F.lit(2), F.length(name)))).cast("int")
        code = F.when(code.between(0xD800, 0xDFFF), 0xFFFD).otherwise(code)
        # The character from its UTF-16 units, of which characters beyond 65535 need two.
        beyond = code - 65536
        units = F.when(code < 65536, F.lpad(F.hex(code), 4, "0")).otherwise(F.concat(
            F.hex(F.floor(beyond / 1024) + 55296), F.hex(beyond % 1024 + 56320)))
        numeric = F.decode(F.unhex(units), "UTF-16BE")
        named = F.element_at(_named_entities(), name)
        char = F.when(code.isNotNull() & (code < 1114112), numeric).otherwise(named)
        return F.coalesce(F.concat(char, rest), F.concat(F.lit("&"), part))

    parts = F.split(_c(col), "&", -1)
    tail = F.transform(F.slice(parts, 2, F.size(parts)), decoded)
    text = F.concat(F.get(parts, F.lit(0)), F.array_join(tail, ""))
    return F.when(_c(col).contains("&"), text).otherwise(_c(col))


def strip_tags(col: Column | str) -> Column:
    """Element text: tags removed and character references decoded."""
    return decode_entities(F.regexp_replace(_c(col), "<[^>]*>", ""))


def _opening_tag(tag: str, classes: list[str]) -> str:
    """Pattern of an opening tag whose class list holds all ``classes``."""
    lookaheads = "".join(rf'(?=(?:[^"]*\s)?{c}[\s"])' for c in classes)
    return rf'<{tag}\s(?:[^>]*\s)?class="{lookaheads}[^"]*"[^>]*>'


def _until_closed(markup: Column, tag: str) -> Column:
    """Markup up to the closing tag that belongs to an element opened just before it.

    The markup is cut at closing tags; the right one is the first by which as many
    elements of the same kind were closed as opened.  NULL when there is none.
    """
    parts = F.split(markup, rf"</{tag}\s*>", -1)
    opened = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.regexp_count(p, F.lit(rf"<{tag}\b")))
    start = F.struct(F.lit(0).alias("closed"), F.lit(0).alias("open"), F.lit(None).cast("int").alias("last"))
    found = F.aggregate(opened, start, lambda at, n: F.struct(
        (at["closed"] + 1).alias("closed"), (at["open"] + n).alias("open"),
        F.coalesce(at["last"], F.when(at["open"] + n == at["closed"], at["closed"] + 1)).alias("last")))
    return F.array_join(F.slice(parts, 1, found["last"]), f"</{tag}>")


def element_text(html: Column | str, tag: str, classes: list[str]) -> Column:
    """Text of the first ``tag`` element whose class list holds all ``classes``, nested elements included.

    NULL when the page has no such element.
    """
    after = F.get(F.split(_c(html), _opening_tag(tag, classes), 2), F.lit(1))
    return strip_tags(_until_closed(after, tag))


def all_element_texts(html: Column | str, tag: str, classes: list[str]) -> Column:
    """Inner markup of every ``tag`` element with the classes, in page order, nested elements included."""
    parts = F.split(_c(html), _opening_tag(tag, classes), -1)

    def inner(part: Column, i: Column) -> Column:
        # Only an element that holds another one with the classes reaches beyond its own part.
        rest = F.array_join(F.slice(parts, i + 2, F.size(parts)), f"<{tag}>")
        return F.coalesce(_until_closed(part, tag), _until_closed(rest, tag))

    return F.filter(F.transform(F.slice(parts, 2, F.size(parts)), inner), lambda x: x.isNotNull())
