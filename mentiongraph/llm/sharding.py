"""Split a corpus into shards of near-equal bytes with a k-d tree.

Equal texts move as one group, whose metadata is that of its first document.
Every node of the tree is cut along its widest metadata dimension, at the
weighted median of its bytes, until no leaf is larger than the target.  All
nodes of a level are cut together, by running totals over range-partitioned
rows, so neither a large node nor a large group gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm.common import running_total, stored, table

SHARDS = 8
DIMENSIONS = ("by_size", "by_source", "by_lang", "by_id")


def _text_rank(col: str) -> Column:
    """A number that orders strings by their first seven bytes."""
    digits = F.substring(F.rpad(F.hex(F.encode(F.coalesce(F.col(col), F.lit("")), "UTF-8")), 14, "0"), 1, 14)
    return F.conv(digits, 16, 10).cast("double")


def split_by_median(groups: DataFrame, levels: int) -> DataFrame:
    """Add ``shard``: the leaf, from 0 to 2**levels - 1, of each group.

    ``groups`` has a unique ``group`` key, its ``bytes`` and the columns named in
    DIMENSIONS.  A dimension's width is its range in the node, as a share of its
    range over all groups; the first of equally wide ones is cut.  Leaves differ
    by no more than the groups that straddle the medians.
    """
    span = groups.agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).first()
    nodes = groups.withColumn("shard", F.lit(0))
    for _ in range(levels):
        width = {d: (F.max(d) - F.min(d)) / F.lit(float(span[d] or 1.0)) for d in DIMENSIONS}
        widest = F.greatest(*width.values())
        cut = F.coalesce(*[F.when(w == widest, F.lit(d)) for d, w in width.items()])
        plan = nodes.groupBy("shard").agg(cut.alias("cut"), F.sum("bytes").alias("total"))
        along = F.coalesce(*[F.when(F.col("cut") == d, F.col(d)) for d in DIMENSIONS])
        placed = running_total(nodes.join(plan, "shard").withColumn("along", along),
                               ["shard"], ["along", "group"], F.col("bytes"), "before")
        right = (2 * F.col("before") + F.col("bytes") > F.col("total")).cast("int")
        nodes = stored(placed.withColumn("shard", 2 * F.col("shard") + right)
                       .select(*groups.columns, "shard"), "nodes")
    return nodes


def shard_documents(docs: DataFrame, target_bytes: int | None = None,
                    shards: int = SHARDS) -> DataFrame:
    """Give every document a ``shard`` and a gapless ``slot`` in it.

    Leaves are halved until their mean size is at most ``target_bytes``, or into
    ``shards`` leaves (a power of two) when no target is given.  ``size`` is the
    text's UTF-8 bytes plus 1, so null and empty texts count 1.  No documents
    give no rows.  Columns other than doc_id, text, lang and source are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.md5(F.encode(text, "UTF-8")).alias("group"),
        _text_rank("source").alias("by_source"), _text_rank("lang").alias("by_lang")), "sizes")
    first = F.struct("doc_id", "by_source", "by_lang")
    groups = stored(
        rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.min(first).alias("first"),
                                  F.max("size").alias("one"))
        .select("group", "bytes", F.log("one").alias("by_size"), "first.by_source", "first.by_lang",
                F.col("first.doc_id").cast("double").alias("by_id")), "groups")
    levels = (shards - 1).bit_length()
    if target_bytes:
        total = groups.agg(F.sum("bytes")).first()[0] or 0
        levels = max(0, -(-total // target_bytes) - 1).bit_length()
    leaves = split_by_median(groups, levels).select("group", "shard")
    placed = rows.join(leaves, "group").select("doc_id", "size", "text_crc32", "shard")
    return running_total(placed, ["shard"], ["doc_id"], F.lit(1), "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return shard_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
