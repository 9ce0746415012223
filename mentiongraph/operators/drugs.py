"""Drug-level reports over the flat mention table and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["atccode", "drug"]


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("drug", "drug_name").withColumnRenamed("atccode", "drug_atc_code")


def _distinct_with_null(col: str) -> F.Column:
    """Distinct values of ``col`` with NULL counted as one more value."""
    return (F.count_distinct(col)
            + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))).cast("long")


def mention_counts_by_drug(mentions: DataFrame) -> DataFrame:
    """Per drug: mentions per source, distinct journals, first and last dates."""
    agg = mentions.groupBy(*KEY).agg(
        F.count_if(F.col("source") == "pubmed").alias("pubmed_mentions"),
        F.count_if(F.col("source") == "trial").alias("trial_mentions"),
        _distinct_with_null("journal_title").alias("journals"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return _named(agg).select("drug_name", "drug_atc_code", "pubmed_mentions",
                              "trial_mentions", "journals", "first_date", "last_date")


def mentions_by_drug_year(mentions: DataFrame) -> DataFrame:
    """Mentions per drug and calendar year (NULL dates form year NULL)."""
    agg = (mentions.withColumn("year", F.year("date"))
           .groupBy(*KEY, "year").agg(
               F.count_if(F.col("source") == "pubmed").alias("pubmed_mentions"),
               F.count_if(F.col("source") == "trial").alias("trial_mentions")))
    return _named(agg).select("drug_name", "drug_atc_code", "year", "pubmed_mentions",
                              "trial_mentions")


def drugs_in_both_sources(mentions: DataFrame) -> DataFrame:
    """Drugs with trial and publication mentions, and the journals both share.

    Mentions are counted per journal first, so they are read once.
    """
    pubmed, trial = F.col("pubmed_mentions") > 0, F.col("trial_mentions") > 0
    per_journal = mentions.groupBy(*KEY, "journal_title").agg(
        F.count_if(F.col("source") == "pubmed").alias("pubmed_mentions"),
        F.count_if(F.col("source") == "trial").alias("trial_mentions"))
    out = per_journal.groupBy(*KEY).agg(
        F.sum("pubmed_mentions").alias("pubmed_mentions"), F.sum("trial_mentions").alias("trial_mentions"),
        F.count_if(pubmed & trial).alias("shared_journals")).where(pubmed & trial)
    return _named(out).select("drug_name", "drug_atc_code", "pubmed_mentions",
                              "trial_mentions", "shared_journals")


def drug_first_mention(mentions: DataFrame) -> DataFrame:
    """Per drug, the journals and sources of its earliest dated mentions.

    Mentions are first counted per (drug, source, journal, date), which bounds
    the rows of even the most mentioned drug by its distinct journal-dates;
    only then does a window find each drug's first date.
    """
    per_day = (mentions.where(F.col("date").isNotNull())
               .groupBy(*KEY, "source", "journal_title", "date")
               .agg(F.count(F.lit(1)).alias("articles")))
    w = Window.partitionBy(*KEY)
    first = (per_day.withColumn("first_date", F.min("date").over(w))
             .where(F.col("date") == F.col("first_date")))
    return _named(first).select("drug_name", "drug_atc_code", "source", "journal_title",
                                "first_date", "articles")


def drug_co_mentions(mentions: DataFrame, article_key: str = "article_key") -> DataFrame:
    """Unordered pairs of drugs found in the same article row, with counts.

    The pairs of one article are bounded by the names its single title can
    hold, so the self-join on the article key stays small per key.
    """
    left = mentions.select(article_key, F.col("drug").alias("drug_a"),
                           F.col("atccode").alias("atccode_a"))
    right = mentions.select(article_key, F.col("drug").alias("drug_b"),
                            F.col("atccode").alias("atccode_b"))
    ordered = ((F.col("drug_a") < F.col("drug_b"))
               | ((F.col("drug_a") == F.col("drug_b")) & (F.col("atccode_a") < F.col("atccode_b"))))
    return (left.join(right, article_key).where(ordered)
            .groupBy("drug_a", "atccode_a", "drug_b", "atccode_b")
            .agg(F.count(F.lit(1)).alias("articles")))


def unmatched_drugs(drugs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Dictionary pairs that no title mentions, empty names included."""
    pairs = drugs.select(*KEY).distinct()
    return pairs.join(mentions.select(*KEY).distinct(), KEY, "left_anti")


def drug_code_conflicts(drugs: DataFrame) -> DataFrame:
    """Names listed under several codes and codes listed under several names."""
    pairs = drugs.select(*KEY).distinct()

    def conflicts(kind: str, by: str, other: str) -> DataFrame:
        return (pairs.groupBy(by).agg(F.sort_array(F.collect_list(other)).alias("others"))
                .where(F.size("others") >= 2)
                .select(F.lit(kind).alias("kind"), F.col(by).alias("value"), "others",
                        F.size("others").alias("n_others")))

    return conflicts("name", "drug", "atccode").unionByName(conflicts("code", "atccode", "drug"))


def unmatched_articles_by_source(articles: DataFrame, mentions: DataFrame,
                                 article_key: str = "article_key") -> DataFrame:
    """Per source: articles, those with at least one mention, blank titles."""
    matched = mentions.select(article_key).distinct().withColumn("_hit", F.lit(True))
    flagged = articles.join(matched, article_key, "left")
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("_hit").isNotNull()).alias("with_mention"),
        F.count_if(F.coalesce(F.length("article_title"), F.lit(0)) == 0).alias("blank_title"))


# Reference SQL (DuckDB, over a view named mention_pairs holding the flat
# mention table) stating what the drug reports return.

MENTION_COUNTS_BY_DRUG_SQL = """
SELECT drug AS drug_name, atccode AS drug_atc_code,
       COUNT(*) FILTER (WHERE source = 'pubmed') AS pubmed_mentions,
       COUNT(*) FILTER (WHERE source = 'trial') AS trial_mentions,
       COUNT(DISTINCT journal_title) + MAX(CASE WHEN journal_title IS NULL THEN 1 ELSE 0 END)
         AS journals,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM mention_pairs GROUP BY drug, atccode
"""

MENTIONS_BY_DRUG_YEAR_SQL = """
SELECT drug AS drug_name, atccode AS drug_atc_code, CAST(year(date) AS INTEGER) AS year,
       COUNT(*) FILTER (WHERE source = 'pubmed') AS pubmed_mentions,
       COUNT(*) FILTER (WHERE source = 'trial') AS trial_mentions
FROM mention_pairs GROUP BY drug, atccode, year(date)
"""

DRUGS_IN_BOTH_SOURCES_SQL = """
WITH m AS (
  SELECT drug, atccode,
         COUNT(*) FILTER (WHERE source = 'pubmed') AS pubmed_mentions,
         COUNT(*) FILTER (WHERE source = 'trial') AS trial_mentions
  FROM mention_pairs GROUP BY drug, atccode),
shared AS (
  SELECT drug, atccode, COUNT(*) AS n FROM (
    SELECT drug, atccode, journal_title FROM mention_pairs WHERE source = 'trial'
    INTERSECT
    SELECT drug, atccode, journal_title FROM mention_pairs WHERE source = 'pubmed')
  GROUP BY drug, atccode)
SELECT m.drug AS drug_name, m.atccode AS drug_atc_code, m.pubmed_mentions, m.trial_mentions,
       COALESCE(shared.n, 0) AS shared_journals
FROM m LEFT JOIN shared
  ON m.drug = shared.drug AND m.atccode IS NOT DISTINCT FROM shared.atccode
WHERE m.pubmed_mentions > 0 AND m.trial_mentions > 0
"""

DRUG_FIRST_MENTION_SQL = """
WITH f AS (
  SELECT drug, atccode, MIN(date) AS first_date
  FROM mention_pairs WHERE date IS NOT NULL GROUP BY drug, atccode)
SELECT m.drug AS drug_name, m.atccode AS drug_atc_code, m.source, m.journal_title,
       f.first_date, COUNT(*) AS articles
FROM mention_pairs m JOIN f
  ON m.drug = f.drug AND m.atccode IS NOT DISTINCT FROM f.atccode AND m.date = f.first_date
GROUP BY m.drug, m.atccode, m.source, m.journal_title, f.first_date
"""
