"""Classification of raw CSV lines and JSON files into records and rejects.

Each input row is classified in one narrow pass (no shuffle): it becomes a
header line, an accepted record with typed columns, or a reject with a stable
reason code.  The classified frame keeps the provenance columns (path,
arrived_at, ...) so quality reports can group by file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiongraph.functions.dates import parse_date
from mentiongraph.functions.jsonfix import STRICT_JSON, json_array_elements, repair_trailing_commas
from mentiongraph.functions.text import (
    clean_field,
    csv_fields,
    is_blank,
    quote_count,
    strip_final_cr,
    trim_space,
)
from mentiongraph.schemas import PUBMED_JSON_RENAME, CsvSpec

HEADER, ACCEPTED, REJECTED = "header", "accepted", "rejected"

#: Fields read from each JSON publication object; other keys are ignored.
JSON_ELEMENT = "id string, title string, date string, journal string"


def _fence(df: DataFrame, computed: list[str]) -> DataFrame:
    """Re-emit the ``computed`` columns through a generator.

    Later filters on these columns (say ``outcome = 'accepted'``) would
    otherwise be pushed below the projections that compute them, and Catalyst
    would inline the whole field split, cleaning and date parsing into the
    filter once per reference - several times slower.  A filter cannot move
    below the generator that produces the columns it reads, so each row's
    classification is computed exactly once.
    """
    kept = [c for c in df.columns if c not in computed]
    row = F.struct(*[F.col(c) for c in computed])
    return df.select(*kept, F.inline(F.array(row)))


def run_timestamp(run_ts: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal for the audit column, independent of time zone."""
    text = run_ts.isoformat(sep=" ") if isinstance(run_ts, dt.datetime) else str(run_ts)
    return F.lit(text).cast(T.TimestampNTZType())


def audit_columns(df: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Add ``deleted = false`` and ``last_updated = run_ts``."""
    return df.withColumns({"deleted": F.lit(False), "last_updated": run_timestamp(run_ts)})


def typed_value(text: Column, kind: T.DataType, further: tuple = ()) -> Column:
    """``text`` as a value of type ``kind``; NULL when it doesn't fit.

    Dates may have any of the known layouts, or of those in ``further``.  A number with more decimals than its
    column keeps doesn't fit, as it would be rounded.
    """
    if isinstance(kind, T.DateType):
        return parse_date(text, further)
    value = text.try_cast(kind)
    if isinstance(kind, T.DecimalType):
        whole = kind.precision - kind.scale
        return F.when(text.try_cast(T.DecimalType(38, 38 - whole)) == value, value)
    return value


def classify_csv(lines: DataFrame, spec: CsvSpec, line_col: str = "line", further: tuple = ()) -> DataFrame:
    """Classify every raw line of a CSV source.

    Adds ``outcome`` (header, accepted, rejected), ``error`` (reason code of
    a reject), the cleaned fields under their output names, and, for fields
    of other types than text, the value plus ``<name>_text`` holding the
    cleaned text.  Reject codes, first that applies: empty_line,
    unbalanced_quote, field_count, cast:<column>.
    """
    text = strip_final_cr(F.col(line_col))
    columns = spec.columns
    fields = csv_fields(text, spec.sep)
    cleaned = {name: clean_field(F.get(F.col("_fields"), i)) for i, name in enumerate(columns)}
    typed = {name: kind for name, kind in columns.items() if not isinstance(kind, T.StringType)}
    shape_error = (F.when(is_blank(F.col("_text")), F.lit("empty_line"))
                   .when(quote_count(F.col("_text")) % 2 == 1, F.lit("unbalanced_quote"))
                   .when(F.size("_fields") != len(columns), F.lit("field_count")))
    df = lines.withColumn("_text", text).withColumn("_fields", fields)
    df = df.withColumns({"_is_header": F.col("_text") == spec.header,
                         "_shape_error": shape_error})
    df = df.withColumns(cleaned)
    error = F.col("_shape_error")
    df = df.withColumns({f"{name}_text": F.col(name) for name in typed})
    df = df.withColumns({name: typed_value(F.col(f"{name}_text"), kind, further) for name, kind in typed.items()})
    for name in typed:
        error = F.coalesce(error, F.when(F.col(name).isNull(), F.lit(f"cast:{name}")))
    df = df.withColumn("error", F.when(~F.col("_is_header"), error))
    outcome = (F.when(F.col("_is_header"), F.lit(HEADER))
               .when(F.col("error").isNull(), F.lit(ACCEPTED))
               .otherwise(F.lit(REJECTED)))
    df = df.withColumn("outcome", outcome).drop("_text", "_fields", "_is_header", "_shape_error")
    computed = [*cleaned, *[f"{name}_text" for name in typed], "error", "outcome"]
    return _fence(df, computed)


def classify_json(files: DataFrame, content_col: str = "content", further: tuple = ()) -> DataFrame:
    """Classify the elements of JSON-array publication files.

    One output row per array element of a file that parses after trailing
    commas are removed, and one row per file that does not (``invalid_json``,
    ``line`` = the whole content).  Element rows carry ``line`` = the element
    as JSON text, the typed article columns and ``date_state``: absent, null
    or the trimmed text.  A present date that is null, empty or unparseable is
    rejected as ``cast:date``; an absent one is an accepted NULL.  The text of
    a valid file is not repeated on the rows of its elements.
    """
    elems = json_array_elements(repair_trailing_commas(F.col(content_col)))
    kept = [c for c in files.columns if c != content_col]
    df = files.withColumn("_elems", elems)
    df = df.withColumns({"_valid": F.col("_elems").isNotNull(),
                         "_broken": F.when(F.col("_elems").isNull(), F.col(content_col))})
    df = df.select(
        *kept, "_valid", "_broken",
        F.posexplode(F.coalesce(F.col("_elems"), F.array(F.lit(None).cast("string"))))
        .alias("element_pos", "_elem"))
    parsed = F.from_json(F.col("_elem"), JSON_ELEMENT, STRICT_JSON)
    has_date = F.coalesce(F.array_contains(F.json_object_keys(F.col("_elem")), "date"), F.lit(False))
    df = df.withColumns({
        "_parsed": parsed,
        "_has_date": has_date,
    })
    date_text = trim_space(F.col("_parsed.date"))
    df = df.withColumns({
        PUBMED_JSON_RENAME["id"]: F.col("_parsed.id"),
        PUBMED_JSON_RENAME["title"]: F.col("_parsed.title"),
        PUBMED_JSON_RENAME["journal"]: F.col("_parsed.journal"),
        "date_text": F.when(F.col("_has_date"), date_text),
        "date_state": (F.when(~F.col("_has_date"), F.lit("absent"))
                       .when(F.col("_parsed.date").isNull(), F.lit("null"))
                       .otherwise(F.lit("text"))),
    })
    df = df.withColumn("date", F.when(F.col("_has_date"), parse_date(F.col("date_text"), further)))
    error = (F.when(~F.col("_valid"), F.lit("invalid_json"))
             .when(F.col("_has_date") & F.col("date").isNull(), F.lit("cast:date")))
    df = df.withColumns({
        "error": error,
        "line": F.coalesce("_elem", "_broken"),
        "element_pos": F.when(F.col("_valid"), F.col("element_pos")),
    })
    df = df.withColumn("outcome", F.when(F.col("error").isNull(), F.lit(ACCEPTED))
                       .otherwise(F.lit(REJECTED)))
    df = df.drop("_elem", "_broken", "_parsed", "_has_date", "_valid")
    computed = ["element_pos", "id", "article_title", "journal_title", "date_text",
                "date_state", "date", "error", "line", "outcome"]
    return _fence(df, computed)


def accepted(classified: DataFrame, columns: list[str] | tuple[str, ...],
             run_ts: dt.datetime | str) -> DataFrame:
    """Accepted rows as a typed table with the audit columns."""
    rows = classified.where(F.col("outcome") == ACCEPTED).select(*columns)
    return audit_columns(rows, run_ts)


def outcomes(classified: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """What ``accepted`` and ``rejects`` read of a classified frame, small enough to keep for both."""
    line = F.when(F.col("outcome") == REJECTED, F.col("line"))
    return classified.where(F.col("outcome") != HEADER).select(*columns, "error", line.alias("line"), "outcome")


def rejects(classified: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected rows as ``(error, line)``; ``line`` is the raw text."""
    return (classified.where(F.col("outcome") == REJECTED)
            .select("error", F.col(line_col).alias("line")))
