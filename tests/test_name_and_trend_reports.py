"""Reports on names, influence and trends against direct computations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentiongraph import queries as q
from mentiongraph.operators import influence, trends
from mentiongraph.operators.mentions import mention_pairs
from mentiongraph.schemas import MENTIONS

# Made-up names: one inside another, twice in one, at its start and its end, and with an accent.
DRUGS = [("1", "Corta"), ("2", "ACORTAN"), ("3", "tatata"), ("4", "tata"), ("5", "Éta"), ("6", "métac"), ("7", "corta"), ("8", ""), ("9", None)]
TITLES = ["acortan", "Acortan and corta", "cortacortan", "tatata", "tatatata", "tata tatata", "xtatata", "MÉTAC", "méta éta", "acorta ncortan", None, ""]


def places(text, part):
    return [i for i in range(len(text)) if text.startswith(part, i)]


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_influence_solves_its_equations(spark, small_dir):
    rng = random.Random(2)
    pairs = {(f"d{rng.randrange(30)}", rng.choice(["1", None]), rng.choice([None, *map(str, range(12))])) for _ in range(70)}
    pairs |= {("hub", "1", str(k)) for k in range(12)} | {("alone", "1", "far")}
    nodes = sorted({("d", *p[:2]) for p in pairs} | {("j", p[2]) for p in pairs}, key=str)
    at = {n: k for k, n in enumerate(nodes)}
    links = np.zeros((len(nodes), len(nodes)))
    for name, code, journal in pairs:
        links[at["d", name, code], at["j", journal]] = links[at["j", journal], at["d", name, code]] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * links / links.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    frame = spark.createDataFrame(list(pairs) * 2, "drug_name string, drug_atc_code string, journal_title string")
    got = {r.journal_title: r for r in influence.journal_influence(frame).collect()}
    assert set(got) == {n[1] for n in nodes if n[0] == "j"}
    for journal, row in got.items():
        assert row.influence == pytest.approx(exact[at["j", journal]], rel=1e-3)
        assert row.drugs == links[at["j", journal]].sum()
    assert influence.journal_influence(frame.limit(0)).collect() == []


def split(counts, start, end, gain):
    """Cuts of a stretch by the definition, one gain after the other."""
    def fit(a, b):
        held = sum(counts[a:b])
        return held * math.log(held / (b - a)) if held else 0.0
    gains = {c: fit(start, c) + fit(c, end) - fit(start, end) for c in range(start + 1, end)}
    if not gains or max(gains.values()) <= gain:
        return []
    at = min(c for c, g in gains.items() if g >= max(gains.values()) - 1e-6)
    return [*split(counts, start, at, gain), at, *split(counts, at, end, gain)]


def test_months_with_a_new_level(spark):
    rng = random.Random(5)
    levels = {"up": [1] * 20 + [6] * 16, "flat": [2] * 36, "wave": ([9] * 6 + [0] * 6) * 3, "late": [0] * 35 + [30]}
    series = {drug: [max(0, n + rng.choice([-1, 0, 0, 1])) if n else 0 for n in level] for drug, level in levels.items()}
    rows = [("trial", drug, None, dt.date(2019 + m // 12, m % 12 + 1, rng.randint(1, 28)), "J", "t", "1")
            for drug, counts in series.items() for m, n in enumerate(counts) for _ in range(n)] + [("trial", "up", None, None, "J", "t", "1")]
    got = defaultdict(dict)
    for r in trends.mention_shifts(spark.createDataFrame(rows, MENTIONS)).collect():
        got[r.drug_name][(r.month.year - 2019) * 12 + r.month.month - 1] = (r.mean_before, r.mean_after)
    for drug, counts in series.items():
        cuts = [0, *split(counts, 0, 36, 10.0), 36]
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(cuts, cuts[1:])]
        assert got[drug] == {c: pytest.approx(m) for c, m in zip(cuts[1:-1], zip(means, means[1:]))}
    assert len(got["up"]) == 1 and got["late"] and not got["flat"]


def test_drugs_of_any_period(spark, small_dir):
    mentions = q.mention_pairs(spark, small_dir).where("date is not null").cache()
    held = defaultdict(set)
    for r in mentions.select("journal_title", "date", "drug").distinct().collect():
        held[r.journal_title, r.date.year * 12 + r.date.month].add(r.drug)
    halves = [trends.monthly_sketches(mentions.where(F.col("source") == s)) for s in ("trial", "pubmed")]
    whole = trends.merged_sketches(halves[0].unionByName(halves[1]))
    for months in (1, 12):
        got = {(r.journal_title, r.month.year * 12 + r.month.month): r.approx_drugs for r in trends.drugs_by_period(whole, months).collect()}
        assert set(got) == set(held)
        exact = {k: len(set().union(*(held.get((k[0], k[1] - back), ()) for back in range(months)))) for k in held}
        close = Counter(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
        assert close[True] >= 0.95 * len(exact)
    assert sorted(map(tuple, q.journal_drugs_by_period(spark, small_dir).collect()), key=str) == sorted(
        map(tuple, trends.drugs_by_period(whole).collect()), key=str)
