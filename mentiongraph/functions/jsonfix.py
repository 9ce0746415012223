"""Repair of JSON text with trailing commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string literal (kept as it is) or a comma followed only by white space and
# then a closing bracket or brace (removed).  Matching strings first keeps
# commas inside string values untouched.
TRAILING_COMMA = r'("(?:[^"\\]++|\\.)*+")|,(?=[ \t\r\n]*[}\]])'

# Options that make Spark's JSON reader follow standard JSON syntax.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedControlChars": "false", "mode": "PERMISSIVE"}


def repair_trailing_commas(text: Column) -> Column:
    """Drop each comma that directly precedes ``]`` or ``}``, outside strings."""
    return F.regexp_replace(text, TRAILING_COMMA, "$1")


def json_array_elements(text: Column) -> Column:
    """Elements of a JSON array as JSON text, or NULL when it is no array.

    Spark's parser stops after the first complete value and would ignore what
    follows it.  So the text is first read as the first of two elements: only when
    the second is then found right behind it does the text hold one value alone.
    The second is the text's own digest, which no text can contain.
    """
    end = F.sha2(text, 256)
    trimmed = F.regexp_replace(text, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    framed = F.from_json(F.concat(F.lit("["), trimmed, F.lit(',"'), end, F.lit('"]')), "array<string>", STRICT_JSON)
    alone = trimmed.startswith("[") & (F.size(framed) == 2) & (F.get(framed, F.lit(1)) == end)
    return F.when(alone, F.from_json(text, "array<string>", STRICT_JSON))
