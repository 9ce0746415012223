"""Dictionary change capture against a direct Python reading of the rules."""

import datetime as dt

import pytest
from mentiongraph.plans import dictionary

# Made-up snapshots: an entry dropped and re-added, a renamed entry, an entry
# dropped for good, an empty snapshot, and two files landing at the same time
# (ordered by path).
SNAPSHOTS = [
    ("s/2019.csv", dt.datetime(2019, 1, 1), [("A1", "Alpha"), ("B1", "Beta"), ("C1", "Gamma")]),
    ("s/2020.csv", dt.datetime(2020, 1, 1), [("A1", "Alpha"), ("C1", "Gamma")]),
    ("s/2021a.csv", dt.datetime(2021, 1, 1), []),
    ("s/2021b.csv", dt.datetime(2021, 1, 1), [("A1", "Alpha"), ("B1", "Beta"), ("C1", "GAMMA")]),
    ("s/2022.csv", dt.datetime(2022, 1, 1), [("A1", "Alpha"), ("B1", "Beta"), ("C1", "GAMMA"),
                                             ("D1", "Delta")]),
]


def _reference():
    order = sorted(SNAPSHOTS, key=lambda s: (s[1], s[0]))
    entries = {e for _, _, es in order for e in es}
    out = {}
    for e in entries:
        present = [e in es for _, _, es in order]
        times = [ts for _, ts, _ in order]
        seen = [t for t, p in zip(times, present) if p]
        state_start = len(present) - 1
        while state_start > 0 and present[state_start - 1] == present[-1]:
            state_start -= 1
        out[e] = (min(seen), max(seen), not present[-1], times[state_start])
    return out


def _frames(spark):
    entries = [(p, code, name) for p, _, es in SNAPSHOTS for code, name in es]
    snaps = [(p, ts) for p, ts, _ in SNAPSHOTS]
    return (spark.createDataFrame(entries, "path string, atccode string, drug string"),
            spark.createDataFrame(snaps, "path string, arrived_at timestamp"))


def _as_dict(df):
    return {(r["atccode"], r["drug"]): (r["first_seen"], r["last_seen"], r["deleted"],
                                        r["last_updated"]) for r in df.collect()}


def _lines(spark, snapshots):
    rows = [(p, ts, line) for p, ts, es in snapshots
            for line in ["atccode,drug", "broken", *[f"{code},{name}" for code, name in es]]]
    return spark.createDataFrame(rows, "path string, arrived_at timestamp, line string")


def test_a_snapshot_older_than_the_history_is_an_error(spark, tmp_path):
    dictionary.update_history(spark, _lines(spark, SNAPSHOTS[1:]), str(tmp_path))
    with pytest.raises(ValueError, match="already merged"):
        dictionary.update_history(spark, _lines(spark, SNAPSHOTS[:1]), str(tmp_path))
