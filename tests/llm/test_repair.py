"""Repairs of conversations against a search of all edits."""

import hashlib
import heapq
import random
import re
from itertools import product

from mentiongraph.llm.repair import cheapest_edits, repair_conversations, repair_report

KINDS = ["s", "u", "a", "-", "st", "ut", "at", "-t", "x"]
SOUND = re.compile(r"(s?(ua)+)?\Z")
BEGUN = re.compile(r"(s?(ua)*u?)?\Z")
TURNS = "conv_id long, turn long, role string, text string, cost string"


def searched(kinds: tuple) -> tuple[int, str]:
    """The cheapest edits, ties to the least letters, by trying them in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(kinds) and SOUND.match(roles):
            return cost, audit
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        following = [(2, "I", at, r) for r in "ua"]
        if at < len(kinds):
            kind = kinds[at]
            following.append((3, "D", at + 1, ""))
            if kind != "x":
                cut = kind.endswith("t")
                following += [(2 + cut, "R", at + 1, r) for r in "ua"]
                following += [(cut, "K", at + 1, kind[0])] if kind[0] != "-" else []
        for more, letter, to, role in following:
            if BEGUN.match(roles + role):
                heapq.heappush(heap, (cost + more, audit + letter, to, roles + role))


def test_edits_equal_a_search():
    rng = random.Random(1)
    cases = [kinds for n in range(4) for kinds in product(KINDS, repeat=n)]
    cases += [tuple(k for k in rng.choices(KINDS[:3] * 3 + KINDS, k=rng.randint(3, 9)) for _ in range(rng.choice([1, 1, 2, 5])))
              for _ in range(500)]
    for kinds in cases:
        assert cheapest_edits(kinds) == searched(kinds), kinds


def test_long_runs_cost_the_least():
    assert cheapest_edits(("u",) * 10_001) == (10_002, "KI" + "KR" * 5000)
    assert cheapest_edits(("x",) * 5000) == (15_000, "D" * 5000)


def test_faults_and_mended_turns(spark):
    # Conversations made up for the test, with faults; the extra column clashes with a result.
    rows = [(1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hi.", ""), (1, 2, "assistant", "Hello! ", ""),
            (2, 5, "user", "One.", ""), (2, 2, "user", "\t\n", ""), (2, 7, "assistant", "Two", ""), (2, 5, "user", "One.", ""),
            (3, None, None, None, ""), (4, 1, "assistant", "Alone.", ""), (None, 1, "user", "No id.", "")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: r for r in repair_conversations(turns, spark.createDataFrame([(9,), (1,)], "conv_id long")).collect()}
    assert {k: tuple(r)[1:8] for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 7, "DKDK"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "IK"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert list(zip(got[4].roles, got[4].texts)) == [("user", ""), ("assistant", "Alone.")]
    assert list(zip(got[2].roles, got[2].texts)) == [("user", "One."), ("assistant", "Two")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(turns, turns).collect()}
    assert digests[4] == hashlib.sha256(b"user:\nassistant:Alone.").hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest()


def test_no_conversations_give_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_conversations(none, none).collect() == []
