"""Column expressions shared by the jobs; all run inside the JVM."""

from mentiongraph.functions.dates import DATE_FORMATS, date_layout, parse_date
from mentiongraph.functions.jsonfix import repair_trailing_commas
from mentiongraph.functions.text import (
    clean_field,
    csv_fields,
    is_blank,
    quote_count,
    scrub_escapes,
    strip_final_cr,
    trim_space,
    unquote,
)

__all__ = [
    "DATE_FORMATS", "date_layout", "parse_date", "repair_trailing_commas",
    "clean_field", "csv_fields", "is_blank", "quote_count", "scrub_escapes",
    "strip_final_cr", "trim_space", "unquote",
]
