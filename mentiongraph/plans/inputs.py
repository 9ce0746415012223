"""The typed tables of the four loads, derived lazily from the raw tables.

Reports that only need the accepted rows (not the written tables) use these
frames directly; nothing is materialised until an action runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators import ingest, mentions
from mentiongraph.schemas import DRUGS_SPEC, PUBMED_CSV_SPEC, TRIALS_SPEC
from mentiongraph.sources import raw

#: Audit timestamp used when a caller gives none, so reruns are identical.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)

ARTICLE_OUTPUT = ("date", "journal_title", "article_title", "id")


#: Article source tag of each typed article table.
SOURCE_OF_TABLE = {"clinical_trials": "trial", "csv_pubmed": "pubmed", "json_pubmed": "pubmed"}


def keyed_articles(classified: DataFrame, table: str) -> DataFrame:
    """Accepted rows of a classified article source, keyed by where they came from.

    ``table`` is clinical_trials or csv_pubmed (CSV lines, keyed by table and
    line id) or json_pubmed (keyed by file id and element position).
    """
    if table == "json_pubmed":
        key = F.concat_ws(":", F.lit(table), F.col("file_id").cast("string"),
                          F.col("element_pos").cast("string"))
    else:
        key = F.concat(F.lit(table + ":"), F.col("line_id").cast("string"))
    return (classified.where(F.col("outcome") == ingest.ACCEPTED)
            .select(F.lit(SOURCE_OF_TABLE[table]).alias("source"), key.alias("article_key"),
                    "path", "arrived_at", *ARTICLE_OUTPUT))


class RawTables:
    """Classified and accepted views over one folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 run_ts: dt.datetime | str = DEFAULT_RUN_TS):
        self.spark = spark
        self.tables_dir = tables_dir
        self.run_ts = run_ts

    # classified inputs
    @cached_property
    def drug_lines(self) -> DataFrame:
        return ingest.classify_csv(raw.drug_lines(self.spark, self.tables_dir), DRUGS_SPEC)

    @cached_property
    def trial_lines(self) -> DataFrame:
        return ingest.classify_csv(raw.trial_lines(self.spark, self.tables_dir), TRIALS_SPEC)

    @cached_property
    def pubmed_lines(self) -> DataFrame:
        return ingest.classify_csv(raw.pubmed_lines(self.spark, self.tables_dir), PUBMED_CSV_SPEC)

    @cached_property
    def pubmed_files(self) -> DataFrame:
        return ingest.classify_json(raw.pubmed_json_files(self.spark, self.tables_dir))

    # accepted tables
    @property
    def drugs(self) -> DataFrame:
        return ingest.accepted(self.drug_lines, DRUGS_SPEC.output, self.run_ts)

    @property
    def clinical_trials(self) -> DataFrame:
        return ingest.accepted(self.trial_lines, ARTICLE_OUTPUT, self.run_ts)

    @property
    def csv_pubmed(self) -> DataFrame:
        return ingest.accepted(self.pubmed_lines, ARTICLE_OUTPUT, self.run_ts)

    @property
    def json_pubmed(self) -> DataFrame:
        return ingest.accepted(self.pubmed_files, ARTICLE_OUTPUT, self.run_ts)

    @property
    def pubmed(self) -> DataFrame:
        return self.csv_pubmed.unionByName(self.json_pubmed)

    @property
    def articles(self) -> DataFrame:
        """Trials (source ``trial``) and publications (source ``pubmed``)."""
        return mentions.tag_articles(self.clinical_trials, self.pubmed)

    @cached_property
    def article_rows(self) -> DataFrame:
        """Accepted articles with ``source`` (trial or pubmed) and provenance.

        ``article_key`` identifies the loaded row (table and line, or file and
        element), so repeated rows stay distinct articles.
        """
        return (keyed_articles(self.trial_lines, "clinical_trials")
                .unionByName(keyed_articles(self.pubmed_lines, "csv_pubmed"))
                .unionByName(keyed_articles(self.pubmed_files, "json_pubmed")))

    @cached_property
    def keyed_mentions(self) -> DataFrame:
        """Mention pairs that still carry the article's key and provenance."""
        return mentions.match_mentions(self.article_rows, self.drugs)

    @property
    def mentions(self) -> DataFrame:
        """The flat mention table."""
        return self.keyed_mentions.select(*mentions.MENTION_COLUMNS)

    def classified_sources(self) -> dict[str, DataFrame]:
        """Classified frames keyed by source name."""
        return {"drugs": self.drug_lines, "clinical_trials": self.trial_lines,
                "csv_pubmed": self.pubmed_lines, "json_pubmed": self.pubmed_files}
