"""Journal-level reports over (journal, drug) pairs.

The flat mentions reduce to distinct (journal_title, drug_name, drug_atc_code)
rows, so the nested graph never has to be built just to rank journals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.functions.text import SPACE_CLASS



def journal_order() -> list[F.Column]:
    """Count descending, then title ascending with NULL first."""
    return [F.col("nb_distinct_drug_mention").desc(), F.col("journal_title").asc_nulls_first()]


def pairs_from_mentions(mentions: DataFrame) -> DataFrame:
    """Distinct (journal, drug name, code) among flat mentions."""
    return (mentions.select("journal_title", F.col("drug").alias("drug_name"),
                            F.col("atccode").alias("drug_atc_code"))
            .distinct())


def journal_drug_counts(pairs: DataFrame) -> DataFrame:
    """Per journal: distinct drug names, and distinct (name, code) rows."""
    return pairs.groupBy("journal_title").agg(
        F.count_distinct("drug_name").alias("nb_distinct_drug_mention"),
        F.count(F.lit(1)).alias("nb_drug_codes"))


def top_journals(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` journals citing the most distinct drug names.

    Ties are broken by title ascending, NULL first; rows come in rank order.
    Spark plans ``orderBy().limit()`` as a top-k: each task keeps its best
    ``k`` rows and only those are merged.
    """
    counts = pairs.groupBy("journal_title").agg(
        F.count_distinct("drug_name").alias("nb_distinct_drug_mention"))
    return counts.orderBy(*journal_order()).limit(k)


def approx_journal_drug_counts(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct-drug count per journal from a HyperLogLog++ sketch.

    Each task builds a small sketch per journal and only sketches are
    shuffled, so memory does not grow with the number of distinct drugs.  With
    ``rsd`` = 1% relative standard deviation, estimates fall within 5% far more
    often than 95% of the time; small counts are near exact.
    """
    return pairs.groupBy("journal_title").agg(
        F.greatest(F.approx_count_distinct("drug_name", rsd), F.lit(1)).cast("long")
        .alias("approx_drugs"))


def top_journals_by_year(merged_dates: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar year, the ``k`` journals with the most distinct drug names.

    ``merged_dates`` holds (atccode, drug, journal_title, date); NULL dates are
    left out.  Ranks are 1-based without gaps; ties go to the smaller title.
    """
    counts = (merged_dates.where(F.col("date").isNotNull())
              .select(F.year("date").alias("year"), "journal_title", "drug")
              .groupBy("year", "journal_title")
              .agg(F.count_distinct("drug").alias("nb_distinct_drug_mention")))
    w = Window.partitionBy("year").orderBy(*journal_order())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def journal_drug_mentions(mentions: DataFrame) -> DataFrame:
    """Journal by drug matrix: article count and first and last dates."""
    return (mentions.groupBy("journal_title", "drug", "atccode")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .select("journal_title", F.col("drug").alias("drug_name"),
                    F.col("atccode").alias("drug_atc_code"), "articles", "first_date",
                    "last_date"))


def journal_article_counts(articles: DataFrame) -> DataFrame:
    """Articles per (source, journal) with their date range."""
    return articles.groupBy("source", "journal_title").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def folded_title() -> F.Column:
    """The journal title in lower case, white-space runs made one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower("journal_title"), SPACE_CLASS + "+", " "))


def folded_journal_counts(mentions: DataFrame) -> DataFrame:
    """Distinct drug names per folded journal title, so that spellings count together."""
    counts = mentions.groupBy(folded_title().alias("journal_title")).agg(
        F.count_distinct("drug").alias("nb_distinct_drug_mention"))
    return counts.orderBy(*journal_order())


def journal_name_variants(articles: DataFrame) -> DataFrame:
    """Exact journal titles whose normalised form is shared by another title.

    Normalising is what ``folded_title`` does.
    """
    per_title = (articles.where(F.col("journal_title").isNotNull())
                 .groupBy("journal_title").agg(F.count(F.lit(1)).alias("articles"))
                 .withColumn("normalized", folded_title()))
    shared = (per_title.groupBy("normalized").agg(F.count(F.lit(1)).alias("_titles"))
              .where(F.col("_titles") >= 2).select("normalized"))
    return per_title.join(shared, "normalized").select("journal_title", "normalized", "articles")


# Reference SQL (DuckDB, over a view named mention_pairs holding the flat
# mention table) stating what the journal reports return.

JOURNAL_DRUG_COUNTS_SQL = """
SELECT journal_title, COUNT(DISTINCT drug) AS nb_distinct_drug_mention,
       COUNT(*) AS nb_drug_codes
FROM (SELECT DISTINCT journal_title, drug, atccode FROM mention_pairs)
GROUP BY journal_title
"""

TOP_JOURNALS_100_SQL = """
SELECT journal_title, COUNT(DISTINCT drug) AS nb_distinct_drug_mention
FROM mention_pairs GROUP BY journal_title
ORDER BY nb_distinct_drug_mention DESC, journal_title ASC NULLS FIRST LIMIT 100
"""

TOP_JOURNALS_BY_YEAR_10_SQL = """
WITH c AS (
  SELECT CAST(year(date) AS INTEGER) AS year, journal_title,
         COUNT(DISTINCT drug) AS nb_distinct_drug_mention
  FROM mention_pairs WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY nb_distinct_drug_mention DESC,
                                 journal_title ASC NULLS FIRST) AS rank
  FROM c)
SELECT year, journal_title, nb_distinct_drug_mention, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
"""

JOURNAL_DRUG_MENTIONS_SQL = """
SELECT journal_title, drug AS drug_name, atccode AS drug_atc_code, COUNT(*) AS articles,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM mention_pairs GROUP BY journal_title, drug, atccode
"""
