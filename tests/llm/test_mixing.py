"""Mixes against the targets, limits and block counts that define them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mentiongraph.llm import mixing

DOCS = "doc_id long, source string, text string, words string"


def made_up(spark, sizes: dict):
    rows = [(1000 * i + k, source, " ".join(f"w{j}" for j in range(n)), None)
            for i, (source, counts) in enumerate(sizes.items()) for k, n in enumerate(counts)]
    return spark.createDataFrame(rows, DOCS)


SIZES = {"a": [40] * 60, "b": [7, 0, 13] * 20, "c": [100], None: [25] * 30, "": [0]}


@pytest.fixture(scope="module")
def docs(spark):
    return made_up(spark, SIZES)


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame([("a", 1), ("b", 3), ("c", 2), (None, 1), ("", 1), ("unused", 9)], "source string, weight int")


def test_sources_reach_their_targets(docs, weights):
    # 3650 words; "c" and "b" stop at 3 times their 100 and 400, and the rest is halved.
    mix = mixing.mix_documents(docs, weights, shards=5, blocks_per_shard=8).collect()
    assert {r.source: r.target for r in mix} == {"a": 1075.0, "b": 1200.0, "c": 300.0, None: 1075.0, "": 0.0}
    taken, by_doc = Counter(), Counter()
    for r in mix:
        taken[r.source] += r.words
        by_doc[r.doc_id] += r.words
        assert 0 <= r.words <= r.size and (r.shard is None) == (r.words == 0)
    assert taken == {"a": 1075, "b": 1200, "c": 300, None: 1075, "": 0}
    assert len({(r.row, r.copy) for r in mix}) == len(mix) and len(by_doc) == docs.count()
    assert {r.shard for r in mix} - {None} == set(range(5))
    again = mixing.mix_documents(docs.repartition(7), weights, shards=5, blocks_per_shard=8).collect()
    assert sorted(map(str, ((r.doc_id, r.copy, r.words, r.shard) for r in mix))) == sorted(
        map(str, ((r.doc_id, r.copy, r.words, r.shard) for r in again)))


@pytest.mark.parametrize("shards", [1, 2, 7, 16])
def test_every_block_goes_to_one_shard(spark, shards):
    counts = {"=a": 300, "=b": 41, "": 1, "=none": 0}
    split = mixing.split_quotas(spark.createDataFrame(list(counts.items()), "key string, blocks long"), shards, 3).collect()
    dealt, sizes = Counter(), Counter()
    for r in split:
        dealt[r.key] += r.blocks
        sizes[r.shard] += r.blocks
    assert dealt == {"=a": 300, "=b": 41, "": 1}
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 4


def test_draws_follow_the_hypergeometric_mean(spark):
    quotas = spark.createDataFrame([("=a", 60), ("=b", 40)], "key string, blocks long")
    left = [mixing.split_quotas(quotas, 2, seed).where("shard = 0 and key = '=a'").first().blocks for seed in range(12)]
    assert len(set(left)) > 2 and abs(sum(left) / 12 - 30) < 3  # the standard deviation of the mean is 0.7


def test_texts_of_the_mix(docs, weights):
    mix = mixing.mix_documents(docs, weights, shards=2).cache()
    texts = mixing.mixed_texts(docs, mix)
    counted = texts.groupBy("shard").agg(F.sum(mixing.word_count("text")).alias("words"))
    assert sorted(map(tuple, counted.collect())) == sorted(
        map(tuple, mix.where("words > 0").groupBy("shard").agg(F.sum("words")).collect()))
    cut = mix.where("words > 0 and words < size").first()
    kept = texts.where((F.col("doc_id") == cut.doc_id) & (F.col("place") == cut.place)).first().text
    assert kept == " ".join(f"w{j}" for j in range(cut.words))


def test_odd_rows(spark, weights):
    none = made_up(spark, {})
    assert mixing.mix_documents(none, weights).collect() == []
    rows = [(None, "a", "x y", ""), (1, "a", None, ""), (2, "a", "x y", ""), (2, "a", "x y", ""), (3, "left out", "x", "")]
    mix = mixing.mix_documents(spark.createDataFrame(rows, DOCS), weights)
    assert sorted((str(r.doc_id), r.taken) for r in mix.groupBy("row", "doc_id").agg(F.sum("words").alias("taken")).collect())[1][0] == "2"
    assert mix.agg(F.sum("words")).first()[0] == 7 and mix.where("source = 'left out'").first().words == 0
