"""Find near-duplicate documents with a chosen-path set similarity join.

A document is the set of its five-word shingles.  In each of several trees, the
documents meet in nodes named by a minwise shingle.  A node with many documents
branches: every document follows more of its minwise shingles, chosen by the node,
so that similar documents keep meeting and others part.  A node that no longer
shrinks holds near copies, and is dealt out in blocks.

In a small node all sketches are compared, and what looks similar is strung
together; the strings of all trees make clusters of possible duplicates.  Each
cluster is then settled on the full sets.  Only its connected groups matter, so a
document that already belongs to the largest group need not be compared again, and
a great many copies of one text cost about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm.common import stored, table
from mentiongraph.operators.components import connected_components

SHINGLE = 5
#: Sets are linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Independent trees: documents of similarity 0.75 miss each other in all with 0.25 ** TREES.
TREES = 10
#: One byte of a sketch for each minwise shingle; also what nodes branch by.
SKETCH = 128
#: Equal sketch bytes of a possible duplicate: 5 deviations below what 0.75 gives.
CANDIDATE_BYTES = 72
SMALL_NODE = 1024
BRANCHES = 2
#: A cluster is settled in blocks of about this many shingles, which share centres;
#: with these, a task holds about two blocks at most.
BLOCK_SHINGLES = 4_000_000
CENTRES = 64
CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 63, TREES + SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x100000001B3


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each whole text.

    A to Z are lower-cased; words are what lies between spaces and the control
    characters 9 to 13.  A text of one to four words is one shingle.
    """
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers, inverse = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    n = max(0, len(words) - SHINGLE + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE):
        rolled += words[k:k + n] * _PLACES[k]
    rolled = _mixed(rolled)
    bounds = np.searchsorted(starts, 1 + np.cumsum([0] + [len(p) + 1 for p in parts]))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(rolled[a:b - SHINGLE + 1]))
        else:
            short = np.append(words[a:b] * _PLACES[:b - a], _PLACES[SHINGLE:] * np.uint64(b - a))
            out.append(_mixed(short.sum(dtype=np.uint64, keepdims=True))[:min(1, b - a)])
    return out


def _sets(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, set) of every row, with texts hashed some at a time."""
    ids, texts, held = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        ids.append(doc_id)
        texts.append(text)
        held += len(text or "")
        if held >= CHUNK_BYTES:
            yield from zip(ids, shingle_sets(texts))
            ids, texts, held = [], [], 0
    yield from zip(ids, shingle_sets(texts))


def _minwise(items: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for a in range(0, len(items), 4096):
        np.minimum(least, (items[a:a + 4096, None] * _FACTORS).min(axis=0), out=least)
    return least


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, items in _sets(batch):
            if len(items):
                least = _mixed(_minwise(items))
                out.append((doc_id, len(items), int(items.sum(dtype=np.uint64).astype(np.int64)),
                            int(_mixed(items + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)),
                            least[:TREES].astype(np.int64), least[TREES:].astype(np.uint8).tobytes()))
            else:
                out.append((doc_id, 0, 0, 0, None, None))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "sum_a", "sum_b", "roots", "sketch"])


def _whole_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each node, from batches that are sorted by node."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        node = batch["node"].to_numpy()
        cuts = np.flatnonzero(node[1:] != node[:-1]) + 1
        for k, start in enumerate([0, *cuts] if len(batch) else []):
            part = batch.iloc[start:cuts[k] if k < len(cuts) else len(batch)]
            if held and held[-1]["node"].iloc[-1] != part["node"].iloc[0]:
                yield held[0] if len(held) == 1 else pd.concat(held)
                held = []
            held.append(part)
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held)


def _pairs(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Pairs (a, b) in frames of some size."""
    some, n = [], 0
    for a, b in found:
        some.append((a, b))
        n += len(a)
        if n > 50_000:
            yield pd.DataFrame(np.concatenate([np.stack(x, axis=1) for x in some]), columns=["a", "b"])
            some, n = [], 0
    if some:
        yield pd.DataFrame(np.concatenate([np.stack(x, axis=1) for x in some]), columns=["a", "b"])


def string_together(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sketches that connect whatever similar pairs connect."""
    ends_a, ends_b = [], []
    left = np.arange(len(sketches))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            alike = (sketches[left] == sketches[at]).sum(axis=1) >= CANDIDATE_BYTES
            ends_a.append(np.full(alike.sum(), at))
            ends_b.append(left[alike])
            reached += ends_b[-1].tolist()
            left = left[~alike]
    return np.concatenate(ends_a or [left[:0]]), np.concatenate(ends_b or [left[:0]])


def settle(sets: list[np.ndarray], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets that connect whatever similar pairs connect.

    ``group`` has a number from 0 for each set; sets of one group are connected already.
    """
    size = np.array([len(s) for s in sets])
    names, item = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(size) - size
    group, waiting = group.copy(), np.ones(len(sets), dtype=bool)
    ends_a, ends_b = [], []
    while True:
        open_rows = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(open_rows):
            break
        at = open_rows[0]
        waiting[at] = False
        held = np.zeros(len(names), dtype=bool)
        held[item[starts[at]:starts[at] + size[at]]] = True
        both = np.add.reduceat(held[item], starts, dtype=np.int64)
        alike = np.flatnonzero((100 * both >= SIMILAR * (size + size[at] - both)) & (group != group[at]))
        groups, first = np.unique(group[alike], return_index=True)
        ends_a.append(np.full(len(first), at))
        ends_b.append(alike[first])
        group[np.isin(group, groups)] = group[at]
    return np.concatenate(ends_a or [starts[:0]]), np.concatenate(ends_b or [starts[:0]])


def _possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in _whole_nodes(batches):
            if len(rows) > 1:
                ids = rows["doc_id"].to_numpy()
                a, b = string_together(np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(ids), -1))
                yield ids[a], ids[b]
    return _pairs(found())


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in _whole_nodes(batches):
            if len(rows) > 1:
                ids = rows["doc_id"].to_numpy()
                a, b = settle(rows["items"].tolist(), np.unique(rows["component"], return_inverse=True)[1])
                yield ids[a], ids[b]
    return _pairs(found())


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [(doc_id, items.astype(np.int64)) for doc_id, items in _sets(batch)]
        yield pd.DataFrame(out, columns=["doc_id", "items"])


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node")


def possible_duplicates(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) that string similar sketches together, from all trees.

    ``distinct`` has doc_id, roots (a minwise shingle for each tree) and sketch.
    """
    met = distinct.select("doc_id", F.posexplode("roots").alias("tree", "root")).select(
        "doc_id", F.xxhash64("tree", "root").alias("node"))
    shared = met.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    level = stored(met.join(shared, "node").join(distinct.select("doc_id", "sketch"), "doc_id"), "nodes")
    small = level.where(F.col("size") <= SMALL_NODE).select("node", "doc_id", "sketch")
    large = level.where(F.col("size") > SMALL_NODE)
    while not large.isEmpty():
        byte = F.pmod(F.xxhash64("node", "branch"), F.lit(SKETCH)).cast("int")
        branched = stored(
            large.withColumn("branch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))))
            .select("doc_id", "sketch", F.col("size").alias("above"),
                    F.xxhash64("node", byte, F.substring("sketch", byte + 1, F.lit(1))).alias("node")), "branches")
        sizes = branched.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        level = branched.join(sizes, "node")
        copies = (F.col("size") > SMALL_NODE) & (2 * F.col("size") > F.col("above"))
        block = F.pmod(F.xxhash64("node", "doc_id"), F.ceil(F.col("size") / SMALL_NODE))
        dealt = F.when(copies, F.xxhash64("node", block)).otherwise(F.col("node"))
        small = small.unionByName(level.where(copies | (F.col("size") <= SMALL_NODE))
                                  .select(dealt.alias("node"), "doc_id", "sketch"))
        large = level.where(~copies & (F.col("size") > SMALL_NODE)).select("node", "doc_id", "sketch", "size")
    return _by_node(small).mapInPandas(_possible, "a long, b long").distinct()


def pairs_of_blocks(split: DataFrame) -> DataFrame:
    """Deal clusters out so that documents not yet connected meet: node, doc_id, component.

    ``split`` has doc_id, cluster, component and n_shingles.  The largest component
    of a cluster and all other documents are dealt into blocks of their own, half as
    large as BLOCK_SHINGLES.  Each node holds two blocks, at least one of them of the
    other documents, so its size doesn't grow with the cluster.
    """
    held = split.groupBy("cluster", "component").agg(F.sum("n_shingles").alias("held"))
    largest = held.groupBy("cluster").agg(F.max_by("component", F.struct("held", "component")).alias("largest"),
                                          F.max("held").alias("inside"), F.sum("held").alias("total"))
    count = largest.where("total > inside").select(
        "cluster", "largest", F.ceil(2 * (F.col("total") - F.col("inside")) / BLOCK_SHINGLES).alias("outer"),
        F.ceil(2 * F.col("inside") / BLOCK_SHINGLES).alias("inner"))
    outside, place = F.col("component") != F.col("largest"), F.xxhash64("doc_id", F.lit(2))
    block = F.when(outside, F.pmod(place, "outer")).otherwise(F.col("outer") + F.pmod(place, "inner"))
    others = F.col("outer") + F.when(outside, F.col("inner")).otherwise(0)
    return (split.join(count, "cluster").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1))).where("block != other")
            .select(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("node"),
                    "doc_id", "component"))


def confirmed_links(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of similar full sets that connect all such pairs of a cluster.

    ``clusters`` has doc_id, cluster and n_shingles.  A cluster of several blocks
    is settled block by block, with up to a block of its documents in all of them;
    those outside the largest group that this gives then meet every other document
    in pairs of blocks.
    """
    sets = stored(texts.join(clusters.select("doc_id"), "doc_id", "left_semi")
                  .mapInPandas(_shingle_rows, "doc_id long, items array<long>"), "sets")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
                                             F.count(F.lit(1)).alias("size"))
    one_in = F.greatest(F.ceil(F.col("size") / CENTRES), "blocks")
    rows = stored(clusters.join(blocks, "cluster").withColumn(
        "centre", (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id"), one_in) == 0)), "clusters")

    def settled(dealt: DataFrame) -> DataFrame:
        return stored(_by_node(dealt.join(sets, "doc_id").select("node", "doc_id", "component", "items"))
                      .mapInPandas(_linked, "a long, b long"), "links")

    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")))
    links = settled(rows.withColumn("block", F.explode(F.when(F.col("centre"), every).otherwise(own)))
                    .select(F.xxhash64("cluster", "block").alias("node"), "doc_id", F.col("doc_id").alias("component")))
    split = rows.where("blocks > 1")
    if split.isEmpty():
        return links
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    split = stored(split.join(groups, "doc_id", "left").select(
        "doc_id", "cluster", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "split")
    return links.unionByName(settled(pairs_of_blocks(split)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles and component_id, the least doc_id it is linked to.

    ``docs`` has a unique doc_id and a text; other columns are ignored.  Documents
    are linked, over any number of steps, when their sets are similar.  Null texts
    and texts without words have no shingles and are linked with nothing.  Rows
    without a doc_id get the component of an equal text, or none.
    """
    texts = docs.select("doc_id", "text")
    sets = stored(texts.mapInPandas(_sketches, "doc_id long, n_shingles long, sum_a long, sum_b long, "
                                               "roots array<long>, sketch binary"), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "classes")
    distinct = sets.join(classes.select("doc_id"), "doc_id", "left_semi").select("doc_id", "roots", "sketch")
    clusters = (connected_components(possible_duplicates(distinct))
                .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                .join(classes.select("doc_id", "n_shingles"), "doc_id"))
    found = connected_components(confirmed_links(stored(clusters, "possible"), texts))
    of_class = classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return (sets.select("doc_id", *same).join(of_class, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; its first document is kept."""
    return near_duplicates(table(spark, tables_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
