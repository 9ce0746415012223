"""Find benchmark items inside documents of any length.

Texts are compared as sets of five-word shingles.  A short item fills only a tiny
part of a long document, so their resemblance says nothing; what counts is how
much of the item the document contains.

Items are partitioned by the size of their sets.  Each keeps its smallest shingle
hashes: in the partition of sizes 2**p to 2**(p+1) - 1, so many that a document
holding three quarters of the item must hold one of them.  These MinHash values
are looked up among the shingles of all documents large enough for the partition.
Documents found this way are then compared with the item shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm.common import stored, table

SHINGLE = 5
CONTAINED = 0.75
#: The table of MinHash values (16 bytes each) is broadcast up to this size.
BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(texts: DataFrame, key: str) -> DataFrame:
    """All shingles of ``text`` as columns w0 to w4, with ``n_words`` per text.

    A text of one to four words is one shingle; one without words has none.
    """
    names = [f"w{k}" for k in range(SHINGLE)]
    split = texts.select(key, words(F.col("text")).alias("w0")).withColumn("n_words", F.size("w0"))
    for k in range(1, SHINGLE):
        split = split.withColumn(f"w{k}", F.slice("w0", F.lit(k + 1), F.greatest(F.col("n_words") - k, F.lit(0))))
    return (split.select(key, "n_words", F.posexplode(F.arrays_zip(*names)).alias("at", "w"))
            .where((F.col("at") <= F.col("n_words") - SHINGLE) | (F.col("at") == 0))
            .select(key, "n_words", *[F.col(f"w.{n}").alias(n) for n in names]))


def _hash() -> Column:
    return F.xxhash64(*[f"w{k}" for k in range(SHINGLE)])


def find_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Pairs of a document and an item that it contains to ``contained`` or more.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Returns doc_id, item_id, shared and item_shingles (distinct
    shingles) and containment.  Null and empty texts contain and match nothing,
    nor do rows without an id.  Texts of one id count as one text.
    """
    words_of = F.concat_ws(" ", *[f"w{k}" for k in range(SHINGLE)])
    item_sets = stored(shingles(items, "item_id").select("item_id", words_of.alias("shingle"), _hash().alias("hash"))
                       .distinct(), "items")
    sizes = (item_sets.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"),
                                              F.sort_array(F.collect_set("hash")).alias("hashes"))
             .withColumn("partition_from", F.pow(F.lit(2), F.floor(F.log2("size"))).cast("int")))
    enough = F.floor(2 * F.col("partition_from") * (1 - contained) + 1e-9).cast("int") + 1
    minwise = stored(sizes.select("item_id", F.ceil(F.col("partition_from") * contained).alias("least"),
                                  F.explode(F.slice("hashes", F.lit(1), enough)).alias("hash")), "minwise")
    small = 16 * minwise.count() <= BROADCAST_BYTES
    found = (shingles(docs, "doc_id").select("doc_id", "n_words", _hash().alias("hash"))
             .join(F.broadcast(minwise) if small else minwise, "hash")
             .where(F.greatest(F.col("n_words") - SHINGLE + 1, F.lit(1)) >= F.col("least"))
             .select("doc_id", "item_id").distinct())
    pairs = stored(found, "candidates")
    suspects = docs.select("doc_id", "text").join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    held = (shingles(suspects, "doc_id").select("doc_id", words_of.alias("shingle"))
            .join(item_sets.select("item_id", "shingle"), "shingle").distinct()
            .join(pairs, ["doc_id", "item_id"])
            .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared")))
    return (held.join(item_sets.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles")), "item_id")
            .withColumn("containment", F.col("shared") / F.col("item_shingles"))
            .where(F.col("containment") >= contained)
            .select("doc_id", "item_id", "shared", "item_shingles", "containment"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with that item."""
    return find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
