"""Choices that depend on the size of the input."""

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mentiongraph.functions.jsonfix import json_array_elements
from mentiongraph.operators import drugs, ingest, mentions, trends
from mentiongraph.schemas import  MENTIONS
from mentiongraph.session import written
from mentiongraph.sources import raw, sinks


def test_only_small_tables_are_spread(spark):
    table = written(spark.range(100).coalesce(1), "narrow")
    assert raw.spread(table).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    left_alone = raw.spread(table, below=10)
    assert left_alone.rdd.getNumPartitions() == 1
    assert "Exchange" not in left_alone._jdf.queryExecution().executedPlan().toString()


def test_export_has_a_file_for_each_started_size(spark, tmp_path, monkeypatch):
    table = written(spark.range(50).selectExpr("id % 40 as k", "id as v").repartition(3), "exported")
    assert len(sinks.export_json_arrays(table, str(tmp_path / "one"), ["k"])) == 1
    monkeypatch.setattr(sinks, "FILE_BYTES", 500)
    assert len(sinks.export_json_arrays(table, str(tmp_path / "more"), ["k"])) > 2
    for folder in ("one", "more"):  # ten keys occur twice
        back = sinks.read_json_export(spark, str(tmp_path / folder), table.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))


def test_text_behind_an_array_makes_it_invalid(spark):
    # Made-up files; the second imitates an element behind the array.
    texts = ["[1, 2]", '[1],"end of text"] x', "[1] x", " [ ] ", "{}", None]
    files = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    assert [r[0] for r in files.orderBy("k").select(json_array_elements(files.text)).collect()] == [
        ["1", "2"], None, None, [], None, None]


def _made_up_mentions(spark):
    rows = [(s, d, "A", dt.date(2020, m, 1), j, "t", str(m)) for s, d, m, j in (
        ("trial", "X", 1, None), ("pubmed", "X", 2, None), ("pubmed", "X", 3, "J"), ("trial", "Y", 1, "J"))]
    return written(spark.createDataFrame(rows, MENTIONS), "made-up-mentions")


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_keys_grow_with_the_names(spark, monkeypatch):
    used, grams = [], mentions._title_grams
    monkeypatch.setattr(mentions, "_title_grams", lambda titled, sizes: used.append(sizes) or grams(titled, sizes))
    listed = spark.createDataFrame([("A", n) for n in ("abc", "abcd5", "abcdefgh9", "abcdefghijklmnopq")], "atccode string, drug string")
    titles = spark.createDataFrame([("xabcdefghijklmnopqx",), ("abcdefgh9 abcd5",)], "article_title string")
    assert sorted(r.drug for r in mentions.match_mentions(titles, listed).collect()) == ["abc", "abc", "abcd5", "abcdefgh9", "abcdefghijklmnopq"]
    assert used == [[3, 4, 8, 12]]


def test_drugs_of_both_sources_read_mentions_once(spark):
    both = drugs.drugs_in_both_sources(_made_up_mentions(spark))
    assert [tuple(r) for r in both.collect()] == [("X", "A", 2, 1, 1)]
    assert _plan(both).count("Relation [") == 1


def test_shifts_count_mentions_once(spark):
    assert all("monthly-mentions" in f for f in trends.mention_shifts(_made_up_mentions(spark)).inputFiles())


def test_rows_of_a_valid_file_do_not_repeat_its_text(spark):
    files = spark.createDataFrame([("p", '[{"id": "1"}, {"id": "2"}]'), ("q", "[")], "path string, content string")
    classified = ingest.classify_json(files)
    assert "content" not in classified.columns
    kept = ingest.outcomes(classified, ["id"])
    assert sorted(map(tuple, kept.collect()), key=str) == [("1", None, None, "accepted"), ("2", None, None, "accepted"), (None, "invalid_json", "[", "rejected")]
