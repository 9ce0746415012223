"""Nearest neighbours by inner product with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots.
Vectors near each other see the pivots in nearly the same order.  Each vector is
posted in the inverted files of its nearest pivots.  A query reads the files of
its own nearest pivots, ranks their vectors by the footrule distance between the
two orders, and computes true inner products for the best of them.

Vectors get one more coordinate that brings them all to one length; then the
largest inner product is also the smallest distance.  Equal vectors are indexed
once.  Long inverted files and query lists are split into blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentiongraph.llm.common import stored, table

NEIGHBOURS = 20
#: Pivots are this many vectors, those with the smallest hashes.
PIVOTS = 128
#: Inverted files that each vector is posted in and each query reads.
POSTED = 14
#: Share of a file, best by footrule, that is compared exactly, and the least number.
RERANKED, RERANKED_LEAST = 0.15, 100
FILE_BLOCK, QUERY_BLOCK = 20_000, 5_000


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The rank of every pivot, nearest first, as seen by each vector."""
    nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(nearest.shape, dtype=np.int16)
    np.put_along_axis(ranks, nearest, np.arange(pivots.shape[0], dtype=np.int16)[None, :], axis=1)
    return ranks


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Scale into the unit ball and lift onto the unit sphere."""
    inside = vectors / longest
    lift = np.sqrt(np.maximum(0, 1 - (inside ** 2).sum(axis=1, keepdims=True)))
    return np.concatenate([inside, lift], axis=1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors found for each query vector.

    ``vectors`` has a unique vec_id and an embedding; all embeddings have one
    length.  Unusable vectors (null, zero, or with null or non-finite components)
    and rows without a vec_id take no part; repeated rows count once.  Returns query_id, rank from 1, vec_id and score, ties going to
    the smaller vec_id.  Fewer than ``k`` candidates all appear; none give no rows.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    rows = (vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", value.alias("v"), is_query.alias("asks"))
            .withColumn("code", F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))))
    first = Window.partitionBy("code").orderBy("vec_id")
    distinct = stored(
        rows.select("code", "vec_id", "v").withColumn("nth", F.dense_rank().over(first)).where(F.col("nth") <= k + 1)
        .groupBy("code").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.any_value("v").alias("v")), "vectors")
    queries = stored(rows.where("asks").select("code", F.col("vec_id").alias("query_id")).distinct(), "queries")
    sample = distinct.select("v").orderBy(F.xxhash64("v")).limit(PIVOTS).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = distinct.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    pivots = _lengthened(np.array([r["v"] for r in sample]), longest)

    def post(asking: bool):
        def posted(batches):
            for b in batches:
                v = np.array(b["v"].tolist())
                if asking:
                    v = np.concatenate([v / np.linalg.norm(v, axis=1, keepdims=True), np.zeros((len(v), 1))], axis=1)
                else:
                    v = _lengthened(v, longest)
                ranks = _orders(v, pivots)
                at, pivot = np.nonzero(ranks < POSTED)
                yield pd.DataFrame({"pivot": pivot, "id": b["id"].to_numpy()[at], "v": b["v"].to_numpy()[at],
                                    "ranks": [ranks[i].tobytes() for i in at]})
        return posted

    schema = "pivot int, id long, v array<double>, ranks binary"
    data = stored(distinct.select(F.col("ids")[0].alias("id"), "v").mapInPandas(post(False), schema), "postings")
    asked = distinct.join(queries.select("code").distinct(), "code", "left_semi")
    asks = stored(asked.select(F.col("ids")[0].alias("id"), "v").mapInPandas(post(True), schema), "lookups")

    def blocks(postings: DataFrame, size: int, name: str) -> DataFrame:
        return postings.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    counts = blocks(data, FILE_BLOCK, "files").join(blocks(asks, QUERY_BLOCK, "lists"), "pivot").collect()

    def dealt(postings: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one block of its side, met by every block of the other."""
        of_pivot = F.broadcast(spark.createDataFrame(counts, "pivot int, files int, lists int"))
        return (postings.join(of_pivot, "pivot")
                .withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .groupBy("pivot", "files_block", "lists_block"))

    def search(asks: pd.DataFrame, file: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asks) and len(file):
            ids, v = file["id"].to_numpy(), np.array(file["v"].tolist())
            ranks = np.frombuffer(b"".join(file["ranks"]), dtype=np.int16).reshape(len(ids), -1)
            n = min(len(ids), max(RERANKED_LEAST, int(RERANKED * len(ids))))
            for query, q, order in zip(asks["id"], asks["v"], asks["ranks"]):
                footrule = np.abs(ranks - np.frombuffer(order, dtype=np.int16)).sum(axis=1, dtype=np.int32)
                near = np.argpartition(footrule, n - 1)[:n]
                score = v[near] @ q
                best = np.lexsort((ids[near], -score))[:k + 1]
                out.append(pd.DataFrame({"query": query, "id": ids[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    found = (dealt(asks, "lists", "files").cogroup(dealt(data, "files", "lists"))
             .applyInPandas(search, "query long, id long, score double"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    copies = distinct.select(F.col("ids")[0].alias("id"), "ids")
    answers = (found.groupBy("query", "id").agg(F.max("score").alias("score")).join(copies, "id")
               .select("query", "score", F.explode("ids").alias("vec_id"))
               .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1)
               .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("answers")))
    others = F.slice(F.filter("answers", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.join(distinct.select("code", F.col("ids")[0].alias("query")), "code").join(answers, "query")
            .select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
