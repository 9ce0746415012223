"""Ready-to-run reports, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the raw tables as Parquet
(``drug_csv_lines.parquet``, ``trial_csv_lines.parquet``,
``pubmed_csv_lines.parquet``, ``pubmed_json_files.parquet``, ``shop_tx.parquet``,
``product_nomenclature.parquet``).  Each function returns a lazy DataFrame.
Jobs that must write tables (the loads, the graph build, the refresh) write
into a fresh run folder under the session's shared folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators import (components, drugs, influence, journals, purchases, sales,
                                    trends)
from mentiongraph.operators import forecast
from mentiongraph.plans import dictionary, sales_reports
from mentiongraph.plans.inputs import DEFAULT_RUN_TS, RawTables
from mentiongraph.schemas import ARTICLES, DRUG_MENTION, DRUGS, ERRORS
from mentiongraph.session import new_run_dir, table_path
from mentiongraph.sources import raw, sinks

GRAPH_KEY = ["drug_name", "drug_atc_code"]


# Loads ---------------------------------------------------------------------


# Mentions and graph -----------------------------------------------------------

def mention_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat mention table over trials and publications."""
    return RawTables(spark, tables_dir).mentions


def top_journals(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Journals citing the most distinct drugs, top ``k``."""
    pairs = journals.pairs_from_mentions(RawTables(spark, tables_dir).mentions)
    return journals.top_journals(pairs, k)


def journal_drug_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drugs per journal, every journal."""
    pairs = journals.pairs_from_mentions(RawTables(spark, tables_dir).mentions)
    return journals.journal_drug_counts(pairs)


def approx_journal_drug_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct drugs per journal."""
    mentions = RawTables(spark, tables_dir).mentions
    return journals.approx_journal_drug_counts(mentions.withColumnRenamed("drug", "drug_name"))


def journal_drug_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per journal and drug with first and last dates."""
    return journals.journal_drug_mentions(RawTables(spark, tables_dir).mentions)


def journal_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per source and journal, mentioned or not."""
    return journals.journal_article_counts(RawTables(spark, tables_dir).article_rows)


def journal_title_normalised_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drugs per journal, with all spellings of a title counted together."""
    return journals.folded_journal_counts(RawTables(spark, tables_dir).mentions)


def journal_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal titles differing only in case or spacing."""
    return journals.journal_name_variants(RawTables(spark, tables_dir).article_rows)


def mention_counts_by_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drug: mentions per source, journals, first and last dates."""
    return drugs.mention_counts_by_drug(RawTables(spark, tables_dir).mentions)


def mentions_by_drug_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per drug and year, per source."""
    return drugs.mentions_by_drug_year(RawTables(spark, tables_dir).mentions).withColumn(
        "year", F.col("year").cast("int"))


def drugs_in_both_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs mentioned in trials and publications, with shared journals."""
    return drugs.drugs_in_both_sources(RawTables(spark, tables_dir).mentions)


def drug_first_mention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drug's earliest mention date with its journals and sources."""
    return drugs.drug_first_mention(RawTables(spark, tables_dir).mentions)


def drug_co_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of drugs named in the same article title."""
    return drugs.drug_co_mentions(RawTables(spark, tables_dir).keyed_mentions)


def unmatched_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary entries no title mentions."""
    t = RawTables(spark, tables_dir)
    return drugs.unmatched_drugs(t.drugs, t.mentions)


def unmatched_articles_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: loaded articles, matched articles and blank titles."""
    t = RawTables(spark, tables_dir)
    return drugs.unmatched_articles_by_source(t.article_rows, t.keyed_mentions)


def drug_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names under several codes and codes under several names."""
    return drugs.drug_code_conflicts(RawTables(spark, tables_dir).drugs)


def drug_journal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of drugs through shared journals."""
    pairs = journals.pairs_from_mentions(RawTables(spark, tables_dir).mentions)
    return components.drug_journal_components(pairs)


def journal_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals scored by their place in the graph of drugs and journals."""
    return influence.journal_influence(journals.pairs_from_mentions(RawTables(spark, tables_dir).mentions))


def drug_mention_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a drug's mentions jump or drop to a new level."""
    return trends.mention_shifts(RawTables(spark, tables_dir).mentions)


def journal_drugs_by_period(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Distinct drugs per journal in the year up to each month, from stored monthly summaries."""
    out = new_run_dir(spark, "journal_drugs_by_period")
    sketches = trends.monthly_sketches(RawTables(spark, tables_dir).mentions)
    stored = sinks.overwrite_table(sketches, out, "journal_months")
    return trends.drugs_by_period(spark.read.schema(sketches.schema).parquet(stored), months)


# Delivery quality ---------------------------------------------------------------


def _delivered(spark: SparkSession, tables_dir: str) -> tuple[dict, dict]:
    lines = {"clinical_trials": raw.trial_lines(spark, tables_dir),
             "csv_pubmed": raw.pubmed_lines(spark, tables_dir)}
    files = {"json_pubmed": raw.pubmed_json_files(spark, tables_dir)}
    return lines, files


# Sales ---------------------------------------------------------------------------

def daily_revenue(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Revenue per day of one year, in date order."""
    return sales.daily_revenue(raw.sales(spark, tables_dir), year)


def client_revenue_by_type(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Per client, furniture and decoration revenue of one year."""
    return sales.client_revenue_by_type(raw.sales(spark, tables_dir),
                                        raw.products(spark, tables_dir), year)


def sales_with_product_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with product type and amount."""
    return sales.sales_with_product_type(raw.sales(spark, tables_dir),
                                         raw.products(spark, tables_dir))


def client_revenue_all_types(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Per client and product type, revenue and lines of one year."""
    return sales.client_revenue_all_types(raw.sales(spark, tables_dir),
                                          raw.products(spark, tables_dir), year)


def client_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and product type, revenue per month of all years."""
    return sales.client_revenue_trend(raw.sales(spark, tables_dir), raw.products(spark, tables_dir))


def client_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, the clients who buy again in each later month."""
    return sales.client_retention_cohorts(raw.sales(spark, tables_dir))


def daily_revenue_by_type(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Per day and product type, revenue and lines of one year."""
    return sales.daily_revenue_by_type(raw.sales(spark, tables_dir),
                                       raw.products(spark, tables_dir), year)


def unknown_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of products missing from the nomenclature."""
    return sales.unknown_product_sales(raw.sales(spark, tables_dir),
                                       raw.products(spark, tables_dir))


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids listed more than once."""
    return sales.duplicate_product_ids(raw.products(spark, tables_dir))


def client_type_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, product types bought in the same month more often than chance."""
    return purchases.client_type_affinity(raw.sales(spark, tables_dir), raw.products(spark, tables_dir))


def sales_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the last earlier price of its product."""
    return purchases.sales_price_changes(raw.sales(spark, tables_dir))


def refresh_sales_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the sales reports of all years; returns the summary by month, year and product type."""
    return sales_reports.refresh_sales_reports(spark, raw.sales(spark, tables_dir), raw.products(spark, tables_dir),
                                               new_run_dir(spark, "refresh_sales_reports"))


def revenue_forecast(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2021, 1, 1),
                     days: int = 364) -> DataFrame:
    """Revenue expected on each day from ``first_day`` on, learned from the sales before it."""
    return forecast.revenue_forecast(raw.sales(spark, tables_dir), first_day, days)


def sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts of suspicious sales lines per issue."""
    return sales.sales_anomalies(raw.sales(spark, tables_dir),
                                 raw.products(spark, tables_dir)).select(
        F.col("year").cast("int"), "issue", F.col("rows").cast("long"))


# Change capture --------------------------------------------------------------------

def drug_dictionary_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of dictionary entries across the delivered snapshots, from its written table."""
    return dictionary.update_history(spark, raw.drug_lines(spark, tables_dir),
                                     new_run_dir(spark, "drug_dictionary_cdc"))


DEFAULT_CUTOFF = dt.datetime(2023, 1, 1, 0, 0, 0)
