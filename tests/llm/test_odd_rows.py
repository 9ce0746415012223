"""Rows without an id, repeated rows and nulls in every column have a defined result."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mentiongraph.llm import (chat, decontaminate, linededup, neardup, neighbours, packing, quality, sharding,
                              toxicity, webtext)


def text(name: str, n: int = 80) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


A, B, C = text("a"), text("b"), text("c")
#: Two rows without an id, one row twice, and one id with two texts.
ROWS = [(None, A), (None, None), (1, A), (1, A), (2, B), (2, C), (3, B), (4, None), (5, "")]


def key(row):
    return [(x is not None, x) for x in row]


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=key)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None, None, None) for k, t in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_near_duplicates(docs):
    assert rows_of(neardup.near_duplicates(docs), "doc_id", "n_shingles", "component_id") == sorted(
        [(None, 0, None), (None, 76, 1), (1, 76, 1), (1, 76, 1), (2, 76, 2), (2, 76, 2), (3, 76, 2), (4, 0, 4), (5, 0, 5)], key=key)


def test_packing_places_every_row_once(docs):
    packed = packing.pack(packing.token_pieces(docs)).orderBy("sequence_id", "offset").collect()
    assert sorted((r.doc_id for r in packed), key=lambda k: (k is not None, k)) == [k for k, _ in ROWS]
    ends = {}
    for r in packed:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length


def test_repeated_passages(docs):
    assert rows_of(linededup.remove_repeated_passages(docs), "doc_id", "text") == sorted(ROWS[:6] + [(3, B)] + ROWS[7:], key=key)


def test_benchmark_items(spark, docs):
    items = spark.createDataFrame([(7, B), (7, B), (None, A), (8, None)], "item_id long, text string")
    assert rows_of(decontaminate.find_items(docs, items), "doc_id", "item_id", "containment") == [(2, 7, 1.0), (3, 7, 1.0)]


def test_scores_and_shards_cover_every_row(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 0, 1), (None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    ids = [(k,) for k, _ in ROWS]
    for scored in (toxicity.score(docs, toxicity.train(docs, labels)), quality.co_train(docs, labels)):
        assert rows_of(scored.where(F.col("score").between(0, 1)), "doc_id") == ids
    assert rows_of(sharding.shard_documents(docs), "doc_id") == ids


def test_neighbours_count_repeated_vectors_once(spark):
    vectors = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [2.0, 2.0]), (3, None), (4, [None, 1.0])],
                                    "vec_id long, embedding array<float>")
    assert rows_of(neighbours.nearest_neighbours(vectors, F.lit(True)), "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 6.0), (2, 1, 1, 6.0)]


def test_pages_and_conversations(spark):
    pages = spark.createDataFrame([(None, None, "<p>a</p>"), (None, "u", None), (1, "u", "<p>b</p>"), (1, "u", "<p>b</p>")],
                                  "page_id long, url string, html string")
    assert rows_of(webtext.extract_text(pages), "page_id", "text") == [(None, ""), (None, "a"), (1, "b"), (1, "b")]
    # Turns made up for the test.
    talks = spark.createDataFrame([(None, 1, "user", "a"), (None, 2, "assistant", None), (1, None, None, None),
                                   (1, 1, "assistant", "x"), (1, 1, "assistant", "x")],
                                  "conv_id long, turn long, role string, text string")
    digests = chat.conversation_digests(chat.reply_examples(talks))
    assert rows_of(digests, "conv_id", "n_turns", "loss_chars") == [(None, 2, 0), (1, 3, 2)]


# Made-up texts: each has something that a tokenizer treats in a way of its own.
@pytest.mark.parametrize("text", [
    "a <|endoftext|> B", "<|ENDOFTEXT|> x", "ΣΣ. İ. x", "İ.", "a\x01b", "it's 12,5. don't\t x  y ", "", " \n", "x,.",
    "été Å,", "Å가 가.", "ǅ ß ﬁ.", "中文，ok.", "a b c", ".., ..", "\U0001f600."])
def test_ids_equal_the_plain_tokenizer(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as f:
        settings = f.read()
    plain = Tokenizer.from_str(settings).encode(text, add_special_tokens=False).ids
    assert list(packing._WordTokens(settings).of_each(["some, words.", text, None]))[1] == np.array(plain, dtype="<u4").tobytes()


def test_filtering_stages_keep_columns_of_any_name(spark, tmp_path):
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(1, A, "kept", 7.0), (2, f"{A}\n{B}", "kept", 8.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string, Score double")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repeated_passages):
        docs = stage(spark, docs, str(tmp_path))
    assert rows_of(docs, *docs.columns) == [(1, A, "kept", 7.0), (2, B, "kept", 8.0)]


def test_few_words_are_kept_between_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as f:
        words = packing._WordTokens(f.read())
    for k in range(3):
        words.of([" ".join(f"{k}x{i}" for i in range(150_000))])
    assert len(words) <= 300_000
