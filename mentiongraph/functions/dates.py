"""Parsing and profiling of mixed-layout date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in this order: ISO, month first, day first, full
# English month name, abbreviated month name.  Slash dates are therefore read
# month first unless that is impossible.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "d MMMM yyyy", "d MMM yyyy")

# Profile names of the layouts above, in the same order.
LAYOUT_NAMES = ("iso", "month_first", "day_first", "month_name", "month_abbrev")

# Shape checks: each layout's year must be exactly four digits.
_SHAPES = (
    r"\A\d{4}-\d{1,2}-\d{1,2}\z",
    r"\A\d{1,2}/\d{1,2}/\d{4}\z",
    r"\A\d{1,2}/\d{1,2}/\d{4}\z",
    r"\A\d{1,2} \p{Alpha}+ \d{4}\z",
    r"\A\d{1,2} \p{Alpha}+ \d{4}\z",
)


#: Layouts with a time of day, which is dropped, or a two-digit year from 2000 on, with
#: their shapes.  Loads don't accept them; a later pass over the rejects may.
FURTHER_LAYOUTS = (
    ("yyyy-M-d HH:mm:ss", r"\A\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}\z"),
    ("M/d/yy", r"\A\d{1,2}/\d{1,2}/\d{2}\z"),
    ("d/M/yy", r"\A\d{1,2}/\d{1,2}/\d{2}\z"),
)


def _try_layout(text: Column, fmt: str, shape: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(shape)), F.try_to_date(text, fmt))


def parse_date(text: Column, further: tuple[tuple[str, str], ...] = ()) -> Column:
    """The date of the first layout that reads the whole text, else NULL.

    ``further`` holds more layouts and their shapes, tried after the usual ones.
    """
    return F.coalesce(*[_try_layout(text, f, s) for f, s in (*zip(DATE_FORMATS, _SHAPES), *further)])


def date_layout(text: Column) -> Column:
    """Name of the first layout that reads the text as a real date.

    Returns ``empty`` for empty text and ``invalid`` when nothing applies;
    a NULL input gives NULL so callers can tell JSON null and absent keys
    apart themselves.
    """
    expr = F.when(text == "", F.lit("empty"))
    for fmt, shape, name in zip(DATE_FORMATS, _SHAPES, LAYOUT_NAMES):
        expr = expr.when(_try_layout(text, fmt, shape).isNotNull(), F.lit(name))
    return F.when(text.isNotNull(), expr.otherwise(F.lit("invalid")))
