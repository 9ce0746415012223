"""Mix sources of documents to target weights, as shuffled shards of known composition.

Every source's share is cut into blocks of about the same number of words.  A tree splits
the counts of blocks among the shards: at each node a uniform draw without replacement
decides how many blocks of each source go left, which is a multivariate hypergeometric
draw, so the counts always add up and shards differ only as shuffled data would.  Each
shard then draws that many blocks of each source's random order, none of them twice, and
its documents are shuffled.

Only counts of blocks go through the tree.  Documents find their block by a running total
of words over their source, spread over many tasks however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentiongraph.llm.common import running_total, stored, table

#: A document is used this often at most.
MOST_COPIES = 3
SHARDS = 16
#: Blocks a shard is made of, on average: more mix finer, and take longer to split.
BLOCKS_PER_SHARD = 64
#: White space as it separates words.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key() -> Column:
    """A key for ``source`` that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key")


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words to take of each source, given ``source_size`` and ``weight``.

    Targets are in proportion to the weights and add up to all sizes.  None exceeds
    ``most_copies`` times its source; what is over goes to the others by weight.  Each
    round settles sources at that limit, until no other source is above it.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    rate = settled = None
    while True:
        full = F.lit(False) if rate is None else (F.col("weight") <= 0) | (F.lit(rate) * F.col("weight") >= limit)
        sums = sources.agg(F.sum("source_size"), F.sum(F.when(full & (F.col("weight") > 0), limit)),
                           F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if sums[3] == settled or not sums[2]:
            break
        settled, rate = sums[3], ((sums[0] or 0) - (sums[1] or 0.0)) / sums[2]
    wanted = F.lit(rate or 0.0) * F.col("weight")
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(limit, wanted)).otherwise(0.0))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal ``blocks`` of every ``key`` to the shards: rows of (key, shard, blocks).

    A node holds its sources' counts in one row.  The left half of its shards gets its part
    of the blocks: those with the smallest random numbers.
    """
    counts = F.sort_array(F.collect_list(F.struct("key", "blocks")))
    nodes = quotas.where("blocks > 0").agg(counts.alias("counts")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("width"), "counts")

    def numbers(one: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), one["blocks"]), lambda i: F.xxhash64(
            F.lit(seed), F.col("shard"), F.col("width"), one["key"], i))

    while shards > 1:
        half = F.floor(F.col("width") / 2).cast("int")
        drawn = nodes.withColumn("half", half).withColumn(
            "all", F.array_sort(F.flatten(F.transform("counts", numbers))))
        # A node may be left with no block, or with none for its left half.
        place = F.floor(F.size("all") * F.col("half") / F.greatest(F.col("width"), F.lit(1))).cast("int")
        drawn = drawn.withColumn("last", F.when(place > 0, F.get("all", place - 1))).drop("all")
        left = F.transform("counts", lambda one: F.struct(one["key"].alias("key"), F.when(
            F.col("last").isNull(), 0).otherwise(F.size(F.filter(numbers(one), lambda n: n <= F.col("last"))))
            .cast("long").alias("blocks")))
        drawn = drawn.withColumn("left", left)
        right = F.zip_with("counts", "left", lambda a, b: F.struct(
            a["key"].alias("key"), (a["blocks"] - b["blocks"]).alias("blocks")))
        some = (lambda side: F.filter(side, lambda one: one["blocks"] > 0))
        sides = F.array(F.struct(F.col("shard"), F.col("half").alias("width"), some(F.col("left")).alias("counts")),
                        F.struct((F.col("shard") + F.col("half")).alias("shard"),
                                 (F.col("width") - F.col("half")).alias("width"), some(right).alias("counts")))
        nodes = stored(drawn.select(F.inline(sides)).where("width > 0").repartition("shard"), "mix-nodes")
        shards = -(-shards // 2)
    return nodes.select("shard", F.inline("counts"))


def mix_documents(docs: DataFrame, weights: DataFrame, shards: int = SHARDS,
                  blocks_per_shard: int = BLOCKS_PER_SHARD, most_copies: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """Which documents go to which shard, so that sources have the shares given by ``weights``.

    ``docs`` has doc_id, source and text; ``weights`` has one row of source and weight for each
    source, null included; a source without one isn't used.  The mix has as many words as all
    documents.  Sources above their target lose documents at random, and those below it are
    repeated, each document up to ``most_copies`` times.

    Gives a row per document and copy: ``row`` (tells repeated rows apart), ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words of the source), ``copy`` from
    0, ``words``, ``shard`` and ``place``, which orders a shard at random.  ``words`` is less than
    the size only where a source reaches its target within a document.  Documents not used
    have one row with 0 words and no shard.  The same rows and seed give the same mix.
    The counts of all blocks, 8 bytes each, must fit in a row.
    """
    sizes = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                               _source_key(), word_count("text").alias("size")), "mix-sizes")
    given = weights.select(_source_key(), F.col("weight").cast("double"))
    sources = stored(sizes.groupBy("key").agg(F.sum("size").alias("source_size")).join(given, "key", "left")
                     .fillna(0.0, ["weight"]), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block = max(1.0, total / (shards * blocks_per_shard))
    words = F.round("target").cast("long")
    targets = stored(source_targets(sources, most_copies).withColumn("words_wanted", words).withColumn(
        "blocks", F.when(F.col("words_wanted") > 0, F.greatest(F.lit(1), F.round(F.col("target") / block)))
        .otherwise(0).cast("long")), "mix-targets")

    # Both sides number a source's blocks: in a random order, and in the order of the shards.
    drawn = split_quotas(targets.select("key", "blocks"), shards, seed)
    by_shard = Window.partitionBy("key").orderBy("shard")
    dealt = (drawn.select("key", "shard", F.explode(F.sequence(F.lit(1), F.col("blocks"))))
             .select("key", "shard", F.row_number().over(by_shard).alias("rank")))
    shuffled = Window.partitionBy("key").orderBy(F.xxhash64(F.lit(seed), "key", "block"), "block")
    blocks = (targets.where("blocks > 0").select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
              .withColumn("rank", F.row_number().over(shuffled)).join(dealt, ["key", "rank"]).select("key", "block", "shard"))

    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = running_total(sizes.withColumn("order", order), ["key"], ["order", "doc_id", "size", "row"], F.col("size"), "at")
    start = F.col("copy") * F.col("source_size") + F.col("at")
    copies = (placed.join(targets.drop("weight"), "key")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))))
              .withColumn("words", F.greatest(F.lit(0), F.least("size", F.col("words_wanted") - start)))
              .where("copy = 0 or words > 0")
              .withColumn("block", F.when(F.col("words") > 0, F.least(
                  F.col("blocks") - 1, F.floor(start / F.col("words_wanted") * F.col("blocks"))))))
    return copies.join(blocks, ["key", "block"], "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", "copy", "words", "shard",
        F.xxhash64(F.lit(seed), "copy", "doc_id", "row").alias("place"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix's texts as (shard, place, doc_id, text); sort by shard and place to write them.

    ``docs`` has one text for each doc_id.  A text that is used in part keeps its first words.
    """
    used = mix.where("words > 0").select("doc_id", "shard", "place", "size", "words")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                                 F.lit(1), F.col("words").cast("int")), "")
    return docs.select("doc_id", "text").join(used, "doc_id").select(
        "shard", "place", "doc_id", F.when(F.col("words") < F.col("size"), first).otherwise(F.col("text")).alias("text"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix whose sources weigh 1, 2, 3, 1, 2, 3 ... in order."""
    docs = table(spark, tables_dir, "documents")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().select("source", ((number - 1) % 3 + 1).alias("weight"))
    taken = F.sum("words").alias("taken")
    return (mix_documents(docs, weights).groupBy("row", "doc_id", "size", "source_size", "target").agg(taken).drop("row"))
