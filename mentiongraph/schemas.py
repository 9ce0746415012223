"""Schemas of the raw inputs, the typed tables and the mention graph."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw inputs --------------------------------------------------------------

#: One row per physical line of a delivered CSV file.
CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

#: One row per delivered JSON-array file.
JSON_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

#: Sales lines, one per product per sale.
SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("prod_price", T.DecimalType(12, 2)),
    T.StructField("prod_qty", T.IntegerType()),
])

#: Product nomenclature.
PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_type", T.StringType()),
])

RAW_SCHEMAS = {
    "drug_csv_lines": CSV_LINES,
    "trial_csv_lines": CSV_LINES,
    "pubmed_csv_lines": CSV_LINES,
    "pubmed_json_files": JSON_FILES,
    "shop_tx": SALES,
    "product_nomenclature": PRODUCTS,
}

# Typed tables ------------------------------------------------------------

DRUGS = T.StructType([
    T.StructField("atccode", T.StringType()),
    T.StructField("drug", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

#: clinical_trials, csv_pubmed, json_pubmed and pubmed share this schema.
ARTICLES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("journal_title", T.StringType()),
    T.StructField("article_title", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

ERRORS = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("line", T.StringType()),
])

ARTICLE_ENTRY = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("journal_title", T.StringType()),
    T.StructField("article_title", T.StringType()),
    T.StructField("id", T.StringType()),
])

JOURNAL_ENTRY = T.StructType([
    T.StructField("journal_title", T.StringType()),
    T.StructField("date_mention", T.ArrayType(
        T.StructType([T.StructField("date", T.StringType())]))),
])

#: The nested drug mention graph, one row per (drug name, code).
DRUG_MENTION = T.StructType([
    T.StructField("drug_name", T.StringType()),
    T.StructField("drug_atc_code", T.StringType()),
    T.StructField("journals", T.ArrayType(JOURNAL_ENTRY)),
    T.StructField("pubmed_articles", T.ArrayType(ARTICLE_ENTRY)),
    T.StructField("clinical_trials_articles", T.ArrayType(ARTICLE_ENTRY)),
])

#: One row per drug and article that mentions it.
MENTIONS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("drug", T.StringType()),
    T.StructField("atccode", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("journal_title", T.StringType()),
    T.StructField("article_title", T.StringType()),
    T.StructField("id", T.StringType()),
])

#: Columns that every load adds to its typed table.
AUDIT_COLUMNS = ("deleted", "last_updated")

ARTICLE_COLUMNS = ["date", "journal_title", "article_title", "id"]


# Source specifications ---------------------------------------------------

@dataclass(frozen=True)
class CsvSpec:
    """How one CSV source maps to its typed table.

    ``header`` is the exact header line, its names parted by ``sep``; ``rename``
    maps header names to columns of ``table``, the typed table's schema.  Fields
    are read as the types declared there.
    """

    name: str
    header: str
    table: T.StructType
    rename: dict[str, str] = field(default_factory=dict)
    sep: str = ","

    @property
    def output(self) -> tuple[str, ...]:
        """The table's columns in order, without the audit columns."""
        return tuple(n for n in self.table.names if n not in AUDIT_COLUMNS)

    @property
    def columns(self) -> dict[str, T.DataType]:
        """Output name and type of every field, in header order; undeclared ones are text."""
        types = {f.name: f.dataType for f in self.table.fields}
        names = [self.rename.get(n, n) for n in self.header.split(self.sep)]
        return {n: types.get(n, T.StringType()) for n in names}


DRUGS_SPEC = CsvSpec(
    name="drugs",
    header="atccode,drug",
    table=DRUGS,
)

TRIALS_SPEC = CsvSpec(
    name="clinical_trials",
    header="id,scientific_title,date,journal",
    table=ARTICLES,
    rename={"scientific_title": "article_title", "journal": "journal_title"},
)

PUBMED_CSV_SPEC = CsvSpec(
    name="csv_pubmed",
    header="id,title,date,journal",
    table=ARTICLES,
    rename={"title": "article_title", "journal": "journal_title"},
)

SALES_SPEC = CsvSpec(
    name="sales",
    header="date;client_id;prod_id;prod_price;prod_qty",
    table=T.StructType([*SALES.fields, *DRUGS.fields[-2:]]),
    sep=";",
)

#: JSON publication keys and the typed columns they feed.
PUBMED_JSON_RENAME = {"title": "article_title", "journal": "journal_title",
                      "id": "id", "date": "date"}

#: Reject reason codes of the drug and article loads, in the order they are tested.
REJECT_CODES = ("empty_line", "unbalanced_quote", "field_count",
                "invalid_json", "cast:date")
