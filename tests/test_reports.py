"""Mention-based reports against DuckDB SQL over the flat mention table."""

import os

import duckdb
import pytest

from mentiongraph import queries as q
from mentiongraph.operators import drugs, journals


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def mention_views(spark, small_dir, request, tmp_path_factory):
    views = {}
    for which in ("small", "odd"):
        tables_dir = small_dir if which == "small" else request.getfixturevalue("odd_dir")
        folder = str(tmp_path_factory.mktemp(f"mentions-{which}"))
        q.mention_pairs(spark, tables_dir).write.mode("overwrite").parquet(folder)
        views[which] = (tables_dir, folder)
    return views


def test_spellings_of_a_journal_count_together(spark):
    # Made-up mentions; a name under two codes counts once.
    rows = [("Acta  Medica", "x", "1"), ("ACTA MEDICA ", "x", "2"), ("acta medica", "y", "3"),
            (" ", "x", "1"), ("", "y", "3"), (None, "x", "1"), (None, "x", "2"), ("B", "x", "1")]
    mentions = spark.createDataFrame(rows, "journal_title string, drug string, atccode string")
    assert [tuple(r) for r in journals.folded_journal_counts(mentions).collect()] == [
        ("", 2), ("acta medica", 2), (None, 1), ("b", 1)]
