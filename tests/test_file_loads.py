"""Loads from text files against written-out rows."""

import datetime as dt

import pytest

from mentiongraph.functions.text import csv_fields
from mentiongraph.operators.ingest import classify_json

RUN_TS = dt.datetime(2024, 5, 6, 7, 8, 9)

# Made-up publication lines with the (date, journal, title, id) or the reject code they give.
LINES = [
    ("id,title,date,journal", None),
    ("1,t,03/04/2021,J", (dt.date(2021, 3, 4), "J", "t", "1")),
    ("2,t,26/06/2021,J", (dt.date(2021, 6, 26), "J", "t", "2")),
    ("id,title,date,journal", None),
    ("3,t,31/02/2021,J", "cast:date"),
    ("4,,2021-01-05,J", (dt.date(2021, 1, 5), "J", "", "4")),
    (",t,5 January 2021,J", (dt.date(2021, 1, 5), "J", "t", "")),
    ("", "empty_line"),
    ('5,"say ""hi""",2021-01-05,J', (dt.date(2021, 1, 5), "J", 'say "hi"', "5")),
    ('6,t,2021-01-05,"J', "unbalanced_quote"),
    ("7,t,2021-01-05,J,x", "field_count"),
    ('8," t ",2021-01-05,J\\xe2\\x80', (dt.date(2021, 1, 5), "J", "t", "8")),
    ('9,"a, b",1 Feb 2021,J\r', (dt.date(2021, 2, 1), "J", "a, b", "9")),
]


def _key(row):
    return tuple(map(str, row))


def test_json_elements(spark):
    # Made-up publications, one file cut short.
    text = ('[{"id": 1, "title": "a, ] b", "date": "2021-01-05", "journal": "J"},'
            ' {"title": "x \\\\xe2", "journal": null}, {"id": "3", "date": null},]')
    files = spark.createDataFrame([(1, text), (2, '[{"id": 1')], "file_id long, content string")
    got = [(r.file_id, r.id, r.article_title, r.date, r.error) for r in classify_json(files).collect()]
    assert sorted(got, key=_key) == sorted([
        (1, "1", "a, ] b", dt.date(2021, 1, 5), None), (1, None, "x \\xe2", None, None),
        (1, "3", None, None, "cast:date"), (2, None, None, None, "invalid_json")], key=_key)


@pytest.mark.parametrize("sep", [",", ";", "\t", "|", "^", "]"])
def test_any_separator(spark, sep):
    line = spark.createDataFrame([(f'a{sep}"b{sep}c"{sep}',)], "line string")
    assert line.select(csv_fields(line.line, sep)).first()[0] == ["a", f'"b{sep}c"', ""]
