"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Edits are written as one letter each: D deletes a turn, I inserts an
empty one, K keeps a turn and R gives it the other speaker's role.  The cheapest edits are
found by dynamic programming over four states (nothing yet, after system, after user, after
assistant).

Turns with the same role and fault act alike, so equal neighbours form a run.  A run of n
turns is crossed with the binary powers of its min-plus transition matrix, which are
computed once per kind of turn.  The edits are then unrolled run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
#: Neighbouring role initials of a sound conversation.
SOUND_PAIRS = ("su", "ua", "au")

RESHAPE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
NEVER = float("inf")

#: What comes next in each state, as (role, next state): a user turn, but an assistant after a user.
EXPECTED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Cost of the inserts that complete a conversation ending in each state.
COMPLETED = (0, 2 * INSERT, INSERT, 0)
STATES = range(4)

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, roles array<string>, texts array<string>")


def _kept(kind: str, state: int) -> int | None:
    """The state after keeping a turn whose role starts with ``kind[0]``, or None if it can't stay."""
    if kind[0] == "s":
        return 1 if state == 0 else None
    role, after = EXPECTED[state]
    return after if kind[0] == role[0] else None


@lru_cache(maxsize=None)
def _power(kind: str, k: int) -> tuple[tuple[float, ...], ...]:
    """Least costs between states over 2**k turns of one kind, inserts before each included."""
    if k:
        half = _power(kind, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    rows = []
    for start in STATES:
        best, state, spent = [NEVER] * 4, start, 0
        for _ in STATES:
            for _, cost, after in _edits(kind, state):
                best[after] = min(best[after], spent + cost)
            state, spent = EXPECTED[state][1], spent + INSERT
        rows.append(tuple(best))
    return tuple(rows)


def _edits(kind: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that consume a turn, as (letter, cost, next state), in the order of their letters."""
    found = [("D", DELETE, state)]
    if kind != "x":
        extra = CUT_SHORT if kind.endswith("t") else 0
        if _kept(kind, state) is not None:
            found.append(("K", extra, _kept(kind, state)))
        found.append(("R", RESHAPE + extra, EXPECTED[state][1]))
    return found


def _before(kind: str, n: int, after: tuple) -> tuple:
    """Least costs to the end before a run of n turns, from those after it."""
    k = 0
    while n:
        if n & 1:
            step = _power(kind, k)
            after = tuple(min(step[a][b] + after[b] for b in STATES) for a in STATES)
        n, k = n >> 1, k + 1
    return after


def _unroll(kind: str, n: int, state: int, after: tuple, audit: list[str]) -> int:
    """Append the least letters of the cheapest edits of a run; returns the state after it."""
    if n > 1:
        state = _unroll(kind, n // 2, state, _before(kind, n - n // 2, after), audit)
        return _unroll(kind, n - n // 2, state, after, audit)
    before = _before(kind, 1, after)
    while True:
        options = [(letter, to) for letter, cost, to in _edits(kind, state) if cost + after[to] == before[state]]
        inserted = EXPECTED[state][1]
        if INSERT + before[inserted] == before[state]:
            options.append(("I", inserted))
        letter, to = min(options)
        audit.append(letter)
        state = to
        if letter != "I":
            return state


@lru_cache(maxsize=4096)
def cheapest_edits(kinds: tuple[str, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, the first in ASCII order.

    A kind is ``x`` for a turn that must go; otherwise the first letter of its role (``-`` for
    roles other than system, user and assistant), with a ``t`` behind it if its text is cut short.
    """
    runs = [(kind, len(list(same))) for kind, same in groupby(kinds)]
    after = [COMPLETED]
    for kind, n in reversed(runs):
        after.append(_before(kind, n, after[-1]))
    cost, state, audit = int(after.pop()[0]), 0, []
    for kind, n in runs:
        state = _unroll(kind, n, state, after.pop(), audit)
    return cost, "".join(audit) + "I" * (COMPLETED[state] // INSERT)


def _repaired(roles: list[str], texts: list[str], audit: str) -> tuple[list[str], list[str]]:
    turns, state, given = [], 0, iter(zip(roles, texts))
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(given)
        if letter == "D":
            continue
        if letter == "K":
            state = 1 if role[0] == "s" else EXPECTED[state][1]
        else:
            role, state = EXPECTED[state]
        turns.append((role, text))
    return [r for r, _ in turns], [t for _, t in turns]


def _report(conv_id: int, numbers, roles, texts) -> tuple:
    seen, kinds = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        shown, fault = text.rstrip(WHITE), None
        if not shown:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif not shown.endswith(SENTENCE_ENDS):
            fault = "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
        kinds.append("x" if fault in ("blank", "duplicate") else initial + ("t" if fault else ""))
    known = {int(n) for n in numbers if n is not None and n == n}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[:1] + b[:1] not in SOUND_PAIRS for a, b in zip(roles, roles[1:]))
    cost, audit = cheapest_edits(tuple(kinds))
    return (conv_id, gaps, *counts.values(), illegal, cost, audit, *_repaired(roles, texts, audit))


def _repair_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    for batch in batches:
        yield pd.DataFrame([_report(r.conv_id, r.numbers, list(r.roles), list(r.texts))
                            for r in batch.itertuples(index=False)], columns=names)


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, the cheapest edits that mend it, and the mended turns.

    ``turns`` has conv_id, turn, role and text; null roles and texts are empty, and turns are
    ordered by (turn, role, text), a null turn first.  ``conversations`` adds ids without turns,
    which need no edits.  Rows without a conv_id are left out and other columns are ignored.

    A turn has one fault at most: ``blank`` (no text), ``duplicate`` (role and text came before)
    or ``truncated`` (no sentence end).  Blank and duplicate turns are always deleted.
    ``gaps`` counts the missing turn numbers and ``illegal`` the neighbours whose roles can't
    follow each other.  ``audit`` has one letter per edit.  ``roles`` and ``texts`` are the
    mended turns.  A conversation must fit in a row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = (turns.select("conv_id", turn.alias("one"))
               .unionByName(conversations.select("conv_id"), allowMissingColumns=True)
               .where("conv_id is not null").groupBy("conv_id")
               .agg(F.sort_array(F.collect_list("one")).alias("all")))
    return grouped.select("conv_id", F.col("all.turn").alias("numbers"), F.col("all.role").alias("roles"),
                          F.col("all.text").alias("texts")).mapInPandas(_repair_batches, REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and edits of every conversation, with a digest of its mended turns."""
    lines = F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit(":"), t))
    return repair_conversations(turns, conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.encode(F.array_join(lines, "\n"), "UTF-8"), 256).alias("repaired_sha256"))
