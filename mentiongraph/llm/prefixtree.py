"""Find the prefixes that conversations share, as a tree, by peeling turns off their ends.

A node of the tree is one distinct sequence of first turns.  Each task peels the
conversations it holds: it starts at the greatest depth, merges conversations that end
there into the nodes still alive, strips the last turn of each and regroups them.  All
that a node sums up is additive, so equal nodes of different tasks meet in one shuffle,
however many conversations share them and however deep the tree is.

Two sums count each node of a subtree once: its leaves and its distinct characters.  A
node therefore belongs to its smallest conversation.  The first peeling finds how much of
each conversation's end is its own; the second one only counts what is owned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from mentiongraph.llm.common import stored

#: Turns that a task peels at a time; a longer conversation is peeled alone.
PEELED_TURNS = 200_000

ROOT = b"\0" * 16

NODES = ("node binary, parent binary, depth long, first long, n_convs long, n_ended long, "
         "all_chars long, own_chars long, n_children long, n_leaves long")


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation its turns' digests and lengths, in order; texts are left behind."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"))
    marks = turns.select("conv_id", F.struct(
        "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("mark"))
    return (marks.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
            .where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("mark")).alias("marks"))
            .select("conv_id", F.array_join("marks.digest", "").alias("digests"), F.col("marks.chars").alias("chars")))


def _path(digests: str) -> list[bytes]:
    """Keys of a conversation's nodes, from the root down."""
    keys = [ROOT]
    for at in range(0, len(digests), 32):
        keys.append(hashlib.blake2b(keys[-1] + bytes.fromhex(digests[at:at + 32]), digest_size=16).digest())
    return keys


def _peel(talks: list[tuple]) -> list[tuple]:
    """The tree of some conversations, each given as (id, path, chars, own_from, has_leaf).

    A conversation owns its nodes below depth ``own_from``.
    """
    ending: dict[int, list[tuple]] = {}
    for talk in talks:
        ending.setdefault(len(talk[1]) - 1, []).append(talk)
    nodes, alive = [], {}
    for depth in range(max(ending), -1, -1):
        for conv, path, chars, own_from, has_leaf in ending.get(depth, ()):
            node = alive.setdefault(path[depth], [path, chars, conv, 0, 0, 0, 0, 0, 0, own_from])
            node[2] = min(node[2], conv)
            node[3] += 1
            node[4] += 1
            node[8] += has_leaf
            node[9] = min(node[9], own_from)
        stripped: dict[bytes, list] = {}
        for key, (path, chars, first, n, ended, all_chars, own_chars, children, leaves, own_from) in alive.items():
            last = int(chars[depth - 1]) if depth else 0
            owned = own_from < depth
            all_chars += n * last
            own_chars += last * owned
            nodes.append((key, path[depth - 1] if depth else None, depth, first, n, ended, all_chars, own_chars,
                          children, leaves))
            if depth:
                up = stripped.setdefault(path[depth - 1], [path, chars, first, 0, 0, 0, 0, 0, 0, own_from])
                up[2] = min(up[2], first)
                up[3] += n
                up[5] += all_chars
                up[6] += own_chars
                up[7] += owned
                up[8] += leaves
                up[9] = min(up[9], own_from)
        alive = stripped
    return nodes


def _peel_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in NODES.split(", ")]
    talks, held = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            path = _path(row.digests)
            talks.append((row.conv_id, path, row.chars, row.own_from, row.has_leaf))
            held += len(path)
            if held >= PEELED_TURNS:
                yield pd.DataFrame(_peel(talks), columns=names)
                talks, held = [], 0
    if talks:
        yield pd.DataFrame(_peel(talks), columns=names)


def _merged(paths: DataFrame) -> DataFrame:
    """Nodes of all conversations, peeled in tasks and summed over them."""
    summed = [c for c in ("n_convs", "n_ended", "all_chars", "own_chars", "n_children", "n_leaves")]
    return (paths.select("conv_id", "digests", "chars", "own_from", "has_leaf").mapInPandas(_peel_batches, NODES)
            .groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                 F.min("first").alias("conv_id"), *[F.sum(c).alias(c) for c in summed]))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of shared first turns, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; null roles and texts are empty, and turns
    that share a number are ordered by their content's digest.  ``conversations`` adds ids
    that have no turns; these end at the root.  Rows without a conv_id are left out, other
    columns are ignored, and no conversations give no rows.

    Nodes have ``node`` and ``parent`` (keys; the root's parent is null), ``depth``,
    ``conv_id`` and ``parent_conv_id`` (the smallest conversation through the node and
    through its parent), ``n_convs`` (conversations through it), ``n_ended`` (those that end
    there), ``n_children``, ``n_leaves`` and ``saved_chars``.  The last two cover the subtree:
    its leaves, and the characters saved by keeping each node's last turn once.  That turn is
    the one at position ``depth`` of conversation ``conv_id``.

    The second table has ``conv_id``, ``depth`` and ``node``.  A conversation's digests, 24
    bytes a turn, must fit in a row; its texts needn't.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    found = _merged(paths.withColumns({"own_from": F.size("chars").cast("long"), "has_leaf": F.lit(0)}))
    owners = found.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("owned"), F.max_by(F.col("n_convs") == F.col("n_ended"), "depth").alias("leaf"))
    own = (paths.join(owners, "conv_id", "left").select(
        "conv_id", "digests", "chars",
        (F.size("chars") - F.coalesce("owned", F.lit(0))).cast("long").alias("own_from"),
        F.coalesce(F.col("leaf").cast("int"), F.lit(0)).alias("has_leaf")))
    nodes = stored(_merged(own), "prefix-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(above, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_ended", "n_children", "n_leaves",
        (F.col("all_chars") - F.col("own_chars")).alias("saved_chars"))
    return tree, paths.select("conv_id", F.size("chars").cast("long").alias("depth"),
                              _end_key(F.col("digests")).alias("node"))


@F.pandas_udf(BinaryType())
def _end_key(digests: pd.Series) -> pd.Series:
    return digests.map(lambda d: _path(d)[-1])


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's conversation ids, which arrive sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in batch.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree with a digest of the conversations that end at each node, without keys.

    A digest reads its ids in order, so one task streams those of a node; it keeps none.
    """
    tree, ends = prefix_tree(turns, conversations)
    digests = (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
               .mapInPandas(_digest_ids, "node binary, ends_sha256 string"))
    return tree.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
