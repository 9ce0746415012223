"""String expressions for raw CSV lines and their fields.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from field ends: Unicode white space plus the four
# information separators U+001C-U+001F (together, the characters Python's
# str.strip removes), listed by code point.
SPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
    0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
    0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
SPACE_CHARS = "".join(map(chr, SPACE_CODE_POINTS))
#: The same set as a regular-expression class.
SPACE_CLASS = "[" + "".join(f"\\x{{{c:x}}}" for c in SPACE_CODE_POINTS) + "]"

# Byte-escape debris: a backslash, an x and any two characters.
ESCAPE_DEBRIS = r"(?s)\\x.."

# One CSV field followed by its separator.  Quoted sections may hold separators;
# doubled quotes inside them are just two quoted sections back to back.
FIELD_AND_SEPARATOR = r'((?:[^{0}"]++|"[^"]*+")*+){0}'


def strip_final_cr(line: Column) -> Column:
    """Remove one carriage return ending the line."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space."""
    return F.length(trim_space(text)) == 0


def quote_count(text: Column) -> Column:
    """Number of double-quote characters in the text."""
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def csv_fields(line: Column, sep: str = ",") -> Column:
    """Split a line with balanced quotes into its raw fields, parted by the character ``sep``.

    Separators inside double quotes are data.  One is appended so that every
    field, the last included, is matched together with a trailing separator;
    the fields keep their quotes.
    """
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError(f"a separator is one character other than a quote or line end, not {sep!r}")
    pattern = FIELD_AND_SEPARATOR.format(f"\\x{{{ord(sep):x}}}")
    return F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undo doubled quotes inside them."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def scrub_escapes(text: Column) -> Column:
    """Delete literal byte-escape debris such as ``\\xe2\\x80\\x99``."""
    return F.when(F.contains(text, F.lit("\\x")),
                  F.regexp_replace(text, ESCAPE_DEBRIS, "")).otherwise(text)


def trim_space(text: Column) -> Column:
    """Trim Unicode white space and U+001C-U+001F at both ends."""
    return F.trim(text, F.lit(SPACE_CHARS))


def clean_field(field: Column) -> Column:
    """Unquote, scrub byte-escape debris, then trim; empty stays empty."""
    return F.coalesce(trim_space(scrub_escapes(unquote(field))), F.lit(""))
