"""The prefix tree against one built turn by turn."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from mentiongraph.llm import prefixtree

TURNS = "conv_id long, turn long, role string, text string, node string"


def tree_of(talks: dict) -> set:
    """Rows of the report, from every prefix of every conversation (a tuple of (role, text))."""
    through, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            through[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in through if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(through, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(through[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(min(convs), len(node), min(through[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, convs in through.items()}


def report(spark, talks: dict) -> list:
    # Made-up turns; an extra column has the name of one that the tree adds.
    rows = [(conv, k, role or None, text or None, "x") for conv, turns in talks.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in [*talks, *talks]], "conv_id long")
    return [tuple(r) for r in prefixtree.prefix_report(spark.createDataFrame(rows, TURNS), ids).collect()]


@pytest.mark.parametrize("peeled", [1, 40, prefixtree.PEELED_TURNS])
def test_tree_equals_all_prefixes(spark, monkeypatch, peeled):
    monkeypatch.setattr(prefixtree, "PEELED_TURNS", peeled)
    rng = random.Random(peeled)
    turns = [("user", "a"), ("user", "é b"), ("assistant", ""), ("", "")]
    talks = {conv: tuple(rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 6]))) for conv in range(-3, 90)}
    talks |= {200: (("user", "a"),) * 300, 100: (("user", "a"),) * 300, 150: (("user", "a"),) * 250, 300: (("us", "era"),)}
    got = report(spark, talks)
    assert len(got) == len(set(got)) and set(got) == tree_of(talks)


def test_no_conversations_give_no_tree(spark):
    assert report(spark, {}) == []


def test_conversations_without_turns_end_at_the_root(spark):
    assert set(report(spark, {5: (), 3: ()})) == tree_of({5: (), 3: ()})


def test_rows_without_an_id_are_left_out_and_null_turns_come_first(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "x", ""), (1, 1, "user", "b", ""), (1, None, "user", "a", "")]
    tree, ends = prefixtree.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(None,)], "conv_id long"))
    assert [r.depth for r in tree.orderBy("depth").collect()] == [0, 1, 2]
    assert [(r.conv_id, r.depth) for r in ends.collect()] == [(1, 2)]
