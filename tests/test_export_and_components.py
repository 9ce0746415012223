"""Sharded JSON export round trip and drug clusters against a union-find."""

import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mentiongraph.operators import components
from mentiongraph.sources import sinks


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, j in edges:
        parent.setdefault(("d",) + d, ("d",) + d)
        a, b = find(("d",) + d), find(("j", j))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for d, _ in edges:
        groups.setdefault(find(("d",) + d), set()).add(d)
    return {d: (min(g), len(g)) for g in groups.values() for d in g}


def test_components_match_union_find(spark):
    # Made-up drug-journal edges: a chain through journals, a NULL journal
    # shared by two drugs, one name under two codes, and an isolated drug.
    edges = [(("A", "1"), "J1"), (("B", "2"), "J1"), (("B", "2"), "J2"), (("C", "3"), "J2"),
             (("D", "4"), None), (("E", "5"), None), (("F", "6"), "J3"), (("F", "7"), "J4"),
             (("G", "8"), "J5"), (("C", "3"), "J6"), (("H", "9"), "J6")]
    rows = [(d[0], d[1], j) for d, j in edges]
    pairs = spark.createDataFrame(rows, "drug_name string, drug_atc_code string, journal_title string")
    got = {(r["drug_name"], r["drug_atc_code"]):
           ((r["component_drug_name"], r["component_atc_code"]), r["component_drugs"])
           for r in components.drug_journal_components(pairs).collect()}
    assert got == _union_find(edges)


def test_long_arrays_are_written_in_pieces(spark, tmp_path):
    # Made-up rows: a long array, an empty one and a missing one, with null and quoted values.
    entries = [(None if k % 7 == 0 else f'"{k}",\n', str(k)) for k in range(1000)]
    table = spark.createDataFrame([("a", entries), ("b", []), ("c", None)], "name string, entries array<struct<title string, id string>>")
    path, = sinks.export_json_arrays(table, str(tmp_path / "export"), ["name"], n_files=1)
    with open(path.removeprefix("file:"), encoding="utf-8") as handle:
        lines = handle.read()
    assert max(map(len, lines.splitlines())) < 100
    assert json.loads(lines) == [{"name": "a", "entries": [{"title": t, "id": i} for t, i in entries]},
                                 {"name": "b", "entries": []}, {"name": "c", "entries": None}]


def test_rows_with_long_arrays_get_row_groups_of_their_own(spark, tmp_path):
    texts = F.transform(F.sequence(F.lit(1), F.lit(9000)), lambda k: F.sha2(F.concat("id", k).cast("string"), 512))
    table = spark.range(40).coalesce(1).select("id", texts.alias("texts"))
    sinks.overwrite_table(table, str(tmp_path), "long")
    part, = glob.glob(str(tmp_path / "long" / "part-*"))
    assert pq.ParquetFile(part).metadata.num_row_groups > 1
