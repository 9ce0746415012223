"""Reports over mentions, articles, files and sales against written-out rows."""

import datetime as dt

import pytest

from mentiongraph.operators import drugs, journals
from mentiongraph.operators.ingest import classify_csv, classify_json

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2021, 3, 1)
MENTIONS = "source string, drug string, atccode string, date date, journal_title string, article_title string, id string"
# Made-up mentions: a repeated article, a null journal, a null date and one name under two codes.
ROWS = [("trial", "x", "1", D1, "J", "on x", "n1"), ("trial", "x", "1", D1, "J", "on x", "n1"),
        ("pubmed", "x", "1", D2, "J", "x two", "p1"), ("pubmed", "x", "2", None, None, "x", "p2"),
        ("pubmed", "y", "3", D3, "K", "y", "p3"), ("trial", "y", "3", D3, "K", "y", "n2")]


@pytest.fixture(scope="module")
def mentions(spark):
    return spark.createDataFrame(ROWS, MENTIONS)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_journals_with_few_drugs_are_counted_exactly_by_the_sketch(mentions):
    pairs = journals.pairs_from_mentions(mentions)
    assert [r[:2] for r in rows(journals.approx_journal_drug_counts(pairs))] == [("J", 1), ("K", 1), (None, 1)]


def test_drugs_that_no_title_names(spark, mentions):
    listed = spark.createDataFrame([("1", "x"), ("3", "y"), ("9", "z"), ("9", "z"), (None, "w")], "atccode string, drug string")
    assert {(r.atccode, r.drug) for r in drugs.unmatched_drugs(listed, mentions).collect()} == {("9", "z"), (None, "w")}


def test_articles_that_name_no_drug(spark):
    articles = spark.createDataFrame([("trial", "a", "t"), ("trial", "b", " "), ("pubmed", "c", None), ("pubmed", "d", "x")],
                                     "source string, article_key string, article_title string")
    matched = spark.createDataFrame([("pubmed", "d", "x"), ("pubmed", "d", "x2")], "source string, article_key string, drug string")
    got = {r.source: tuple(r)[1:] for r in drugs.unmatched_articles_by_source(articles, matched).collect()}
    assert set(got) == {"trial", "pubmed"} and got["trial"][0] == got["pubmed"][0] == 2
