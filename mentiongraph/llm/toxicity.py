"""Score documents for toxicity with averaged subword embeddings.

A word is the bag of its 3- to 6-byte grams, its edges included, so a misspelt
or unseen word shares most vectors with the words it resembles.  The vectors of
a passage are averaged and go into a linear softmax; vectors and softmax are
trained together in numpy.  A long document is as toxic as its most toxic
passage, so training and scoring both look at every window of PASSAGE words.

Few labelled documents are easily learnt by heart from their rare words.  Only grams
that occur more often, or less, in toxic documents than chance explains are therefore
trained; all others count as neutral.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm.common import table

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
PASSAGE = 8
#: Standard deviations by which a gram's count in toxic documents must differ from chance.
MIN_EVIDENCE = 2.0
EPOCHS = 20
BATCH = 32
SOFTMAX_RATE, VECTOR_RATE = 0.1, 20.0
#: About this many labelled documents of each class are drawn for training ...
TRAINING_DOCUMENTS = 2000
#: ... and those of more characters left out, as their label says little about a word.
TRAINING_CHARS = 4000
THRESHOLD = 0.3
CHUNK_BYTES = 1 << 20


class Subwords(NamedTuple):
    """Grams of some texts by position; texts' words are numbered through."""

    buckets: np.ndarray      # position x gram length
    valid: np.ndarray        # the gram lies within one word and its edges
    word_starts: np.ndarray  # position of each word
    first_word: np.ndarray   # of each text, and the number of words at the end


def subwords(texts: list[str | None]) -> Subwords:
    """Hash the byte grams of every word of the whole, lower-cased texts."""
    parts = [b" " + (t or "").lower().encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b"".join(parts) + b" " * max(GRAMS), dtype=np.uint8)
    n = len(data) - max(GRAMS)
    space = data <= 32
    starts = space[:n] & ~space[1:n + 1]
    code = data.astype(np.uint32)
    mixed, inside = code[:n], starts | ~space[:n]
    buckets = np.empty((n, len(GRAMS)), dtype=np.int32)
    valid = np.empty((n, len(GRAMS)), dtype=bool)
    for k in range(1, max(GRAMS)):
        if k > 1:
            inside = inside & ~space[k - 1:n + k - 1]
        mixed = (mixed * np.uint32(0x01000193)) ^ code[k:n + k]
        if k + 1 in GRAMS:
            column = GRAMS.index(k + 1)
            buckets[:, column] = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            valid[:, column] = inside
    word_starts = np.flatnonzero(starts)
    ends = np.cumsum([0] + [len(p) for p in parts])
    return Subwords(buckets, valid, word_starts, np.searchsorted(word_starts, ends))


def _texts_from(grams: Subwords, first: int, last: int) -> Subwords:
    """The grams of texts ``first`` to ``last`` - 1, as views."""
    a, b = grams.first_word[first], grams.first_word[last]
    bounds = np.append(grams.word_starts, len(grams.buckets))
    return Subwords(grams.buckets[bounds[a]:bounds[b]], grams.valid[bounds[a]:bounds[b]],
                    grams.word_starts[a:b] - bounds[a], grams.first_word[first:last + 1] - a)


class Model(NamedTuple):
    """What each bucket adds to the toxic class's log-odds, and their constant."""

    weights: np.ndarray
    bias: float


def toxic_passages(texts: Subwords, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each text's most toxic window, and its first and last word + 1."""
    firsts, lasts = texts.first_word[:-1], texts.first_word[1:]
    words, filled = len(texts.word_starts), np.flatnonzero(lasts > firsts)
    odds = np.full(len(firsts), model.bias)
    start, end = firsts.copy(), lasts.copy()
    if words:
        of_position = (model.weights[texts.buckets] * texts.valid).sum(axis=1, dtype=np.float64)
        sums = np.add.reduceat(of_position, texts.word_starts)
        sizes = np.add.reduceat(texts.valid.sum(axis=1), texts.word_starts)
        sums, sizes = (np.concatenate([[0], np.cumsum(x)]) for x in (sums, sizes))
        at = np.arange(words)
        last = np.repeat(lasts, lasts - firsts)
        stop = np.minimum(at + PASSAGE, last)
        mean = (sums[stop] - sums[at]) / np.maximum(1, sizes[stop] - sizes[at])
        mean[(at + PASSAGE > last) & (at != np.repeat(firsts, lasts - firsts))] = -np.inf
        best = np.maximum.reduceat(mean, firsts[filled])
        odds[filled] += best
        hit = np.flatnonzero(mean == np.repeat(best, (lasts - firsts)[filled]))
        text_of = np.repeat(np.arange(len(firsts)), lasts - firsts)[hit]
        found, where = np.unique(text_of, return_index=True)
        start[found], end[found] = hit[where], stop[hit[where]]
    return odds, start, end


def evidence(texts: Subwords, toxic: np.ndarray) -> np.ndarray:
    """By how many standard deviations each bucket's count of toxic documents exceeds chance.

    The variance has 1 added, so that a gram of one or two documents proves nothing.
    """
    bounds = np.append(texts.word_starts, len(texts.buckets))[texts.first_word]
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for label, a, b in zip(toxic.astype(int), bounds[:-1], bounds[1:]):
        counts[label, np.unique(texts.buckets[a:b][texts.valid[a:b]])] += 1
    share, total = toxic.mean(), counts.sum(axis=0)
    return ((counts[1] - share * total) / np.sqrt(share * (1 - share) * total + 1)).astype(np.float32)


def fit(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray, seed: int = 0) -> Model:
    """Train embeddings and softmax together; ``weight`` counts each text.

    Every epoch averages each text's most toxic passage; the first ones go by the
    grams' evidence, the others by what was learnt.  With no texts, or labels of one class, every score is that prior.
    """
    total = max(weight.sum(), 1e-9)
    prior = float(np.clip((weight * toxic).sum() / total, 1e-3, 1 - 1e-3))
    bias = np.array([0.0, np.log(prior / (1 - prior))])
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    if len(set(toxic.tolist())) < 2:
        return Model(weights, float(bias[1]))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    softmax = rng.normal(0, 1, (2, DIMENSIONS)).astype(np.float32)
    grams = subwords(texts)
    found = evidence(grams, toxic)
    telling = np.abs(found) >= MIN_EVIDENCE
    vectors[~telling] = 0
    positions = np.append(grams.word_starts, len(grams.buckets))
    labels = np.stack([1 - toxic, toxic], axis=1)
    scale = weight / weight.mean()
    start, end = grams.first_word[:-1].copy(), grams.first_word[1:].copy()
    for epoch in range(EPOCHS):
        left = 1 - epoch / EPOCHS
        if epoch == 0 or epoch >= 3:
            model = Model(vectors @ (softmax[1] - softmax[0]) if epoch else found, float(bias[1] - bias[0]))
            for first in range(0, len(texts), 200):  # keeps working copies small
                some = slice(first, min(first + 200, len(texts)))
                _, a, b = toxic_passages(_texts_from(grams, some.start, some.stop), model)
                start[some], end[some] = a + grams.first_word[first], b + grams.first_word[first]
        order = rng.permutation(np.flatnonzero(end > start))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            bags = [grams.buckets[a:b][grams.valid[a:b]]
                    for a, b in zip(positions[start[batch]], positions[end[batch]])]
            size = np.array([max(1, len(b)) for b in bags])
            used, index = np.unique(np.concatenate(bags), return_inverse=True)
            text = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
            mean = np.stack([np.bincount(text, vectors[used, d][index], len(bags))
                             for d in range(DIMENSIONS)], axis=1) / size[:, None]
            odds = mean @ softmax.T + bias
            odds -= odds.max(axis=1, keepdims=True)
            share = np.exp(odds)
            share /= share.sum(axis=1, keepdims=True)
            error = (share - labels[batch]) * scale[batch, None]
            toward = np.stack([np.bincount(index, (error[:, c] / size)[text], len(used))
                               for c in (0, 1)], axis=1) @ softmax
            softmax -= SOFTMAX_RATE * left * (error.T @ mean / len(bags)).astype(np.float32)
            bias -= SOFTMAX_RATE * left * error.mean(axis=0)
            vectors[used] -= VECTOR_RATE * left * toward * telling[used, None]
    return Model(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Documents are drawn by a hash of their id, and weighted to stand for all
    labelled ones of their class.  Rows without a label of 0 or 1 are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    drawn = known.where(F.coalesce(*[
        F.when(F.col("toxic") == value, draw < TRAINING_DOCUMENTS / n) for value, n in counts.items()], F.lit(False)))
    rows = (docs.where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARS)
            .join(F.broadcast(drawn), "doc_id").select("toxic", "text").collect())
    toxic = np.array([r["toxic"] for r in rows], dtype=np.float64)
    weight = np.array([counts[r["toxic"]] / max(1, (toxic == r["toxic"]).sum()) for r in rows], dtype=np.float64)
    return fit([r["text"] for r in rows], toxic, weight)


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to documents, from their whole texts alone.

    It replaces a column called ``name``, if there is one.
    A null or empty text gets the share of toxic documents among the labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic_share(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out, chunk, held = [], [], 0
            for text in [*texts, None]:
                chunk.append(text)
                held += len(text or "")
                if held >= CHUNK_BYTES:
                    out.append(toxic_passages(subwords(chunk), shared.value)[0])
                    chunk, held = [], 0
            if chunk:
                out.append(toxic_passages(subwords(chunk), shared.value)[0])
            yield pd.Series(1 / (1 + np.exp(-np.concatenate(out)[:len(texts)])))

    return docs.withColumn(name, toxic_share("text"))


def _held_out() -> Column:
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = train(docs, labels.where(~_held_out()))
    return score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
