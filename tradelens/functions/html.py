"""Cell text and attributes of HTML table markup, as column expressions.

Tag and attribute names are matched case-insensitively, attribute values may
be double-quoted, single-quoted or bare, inner tags are removed and character
entities are unescaped.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_CELL_ATTRS = r"""(?is)<td\b((?:[^>"']|"[^"]*"|'[^']*')*)>"""
TITLE_ATTR = r"""(?is)(?:^|\s)title\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""

# A character reference without its ampersand, and the text behind it.
REFERENCE = r"(?s)^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);(.*)$"


def unescape(text: Column) -> Column:
    """Replace named, decimal and hexadecimal character references; unknown ones stay as written."""
    names = {**name2codepoint, "apos": 39}
    known = F.create_map(*[F.lit(x) for name, code in names.items() for x in (name, chr(code))])

    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, REFERENCE, 1)
        digits = F.when(name.rlike("^#[xX]"), F.upper(F.substring(name, F.lit(3), F.lit(6)))).when(
            name.startswith("#"), F.conv(F.substring(name, F.lit(2), F.lit(7)), 10, 16))
        valid = (F.conv(digits, 16, 10).cast("long") <= 0x10FFFF) & (F.conv(digits, 16, 10).cast("long") > 0)
        numbered = F.when(valid, F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32"))
        char = F.coalesce(F.try_element_at(known, name), numbered)
        return F.coalesce(F.concat(char, F.regexp_extract(part, REFERENCE, 2)), F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    rest = F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), decoded)
    return F.when(F.contains(text, F.lit("&")), F.concat(F.get(parts, 0), F.array_join(rest, ""))).otherwise(text)


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(text, r"^[\s ]+|[\s ]+$", "")


def cell_text(inner_html: Column) -> Column:
    """Text of a cell: inner tags removed, entities unescaped, surrounding white space trimmed."""
    return strip_space(unescape(F.regexp_replace(inner_html, r"<[^>]*>", "")))


def first_cell_title(row_html: Column) -> Column:
    """Unescaped ``title`` attribute of a row's first cell; NULL when it has none."""
    attrs = F.regexp_extract(row_html, FIRST_CELL_ATTRS, 1)
    raw = F.regexp_extract(attrs, TITLE_ATTR, 1)
    quoted = raw.rlike(r"""^(".*"|'.*')$""")
    unquoted = F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.when(attrs.rlike(TITLE_ATTR), unescape(unquoted))
