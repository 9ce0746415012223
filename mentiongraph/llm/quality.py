"""Score document quality by co-training two classifiers on separate views.

One classifier sees only the text's content, the other only the metadata of the
page.  Each round, both are fitted on the labels they have; then each labels the
unlabelled documents it is sure of for the other.  At the end both are
calibrated on the true labels and combined.

Every round covers all documents.  A fit is a few Newton steps, and each step
needs only sums of small matrices that Spark adds up over all rows, so nothing
but those sums and the coefficients reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm.common import stored, table

ROUNDS = 3
NEWTON_STEPS = 4
RIDGE = 1.0
#: A view labels a document for the other when it is this sure.
SURE = 0.97
#: Documents below this score are not kept; doubtful ones are.
KEEP_FROM = 0.3
SOURCE_BUCKETS, LANG_BUCKETS, SIZE_BUCKETS = 32, 8, 12
CONTENT, METADATA = "content", "metadata"

#: Bytes whose share of the text is a feature of its own.
MARKS = [b"!", b"?", b".", b",", b"|", b"#", b"%", b"&", b"*", b"$", b"/", b"\n"]


def content_features(text: str | None) -> list[float]:
    """Shares of letter kinds and marks, word length, length and repetition."""
    data = (text or "").encode("utf-8", "replace")
    n = max(1, len(data))
    byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = byte[32] + byte[10] + 1
    return [1.0, np.log(n) / 10, byte[65:91].sum() / n, byte[48:58].sum() / n,
            byte[128:].sum() / n, min(len(data) / words, 50) / 10,
            len(zlib.compress(data, 1)) / (n + 20),
            *(10 * byte[m[0]] / n for m in MARKS)]


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> list[float]:
    """Hashed source and language, and the stated length by powers of two."""
    out = np.zeros(1 + SOURCE_BUCKETS + LANG_BUCKETS + SIZE_BUCKETS)
    size = 0 if n_chars is None or not n_chars > 0 else int(np.log2(n_chars))
    out[[0, 1 + zlib.crc32((source or "").encode()) % SOURCE_BUCKETS,
         1 + SOURCE_BUCKETS + zlib.crc32((lang or "").encode()) % LANG_BUCKETS,
         1 + SOURCE_BUCKETS + LANG_BUCKETS + min(size // 2, SIZE_BUCKETS - 1)]] = 1
    return out.tolist()


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({
            "doc_id": b["doc_id"],
            CONTENT: [content_features(t) for t in b["text"]],
            METADATA: [metadata_features(*x) for x in zip(b["source"], b["lang"], b["n_chars"])]})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


Rows = dict[str, np.ndarray]
#: From a batch of rows: the features, the labels (0 to 1) and each row's weight.
View = Callable[[Rows], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _rows(batch: pd.DataFrame) -> Rows:
    return {CONTENT: np.array(batch[CONTENT].tolist(), dtype=float),
            METADATA: np.array(batch[METADATA].tolist(), dtype=float),
            "label": batch["label"].to_numpy(dtype=float)}


def fit_views(features: DataFrame, views: dict[str, View], sizes: dict[str, int]) -> dict[str, np.ndarray]:
    """Ridge logistic regressions of several views at once, over all rows."""
    weights = {name: np.zeros(sizes[name]) for name in views}
    for _ in range(NEWTON_STEPS):
        def sums(batches: Iterator[pd.DataFrame], at: dict[str, np.ndarray] = dict(weights)) -> Iterator[pd.DataFrame]:
            total = {name: np.zeros((len(w), len(w) + 1)) for name, w in at.items()}
            for b in batches:
                rows = _rows(b)
                for name, view in views.items():
                    x, y, weight = view(rows)
                    p = _sigmoid(x @ at[name])
                    total[name][:, :-1] += x.T @ (x * (weight * p * (1 - p))[:, None])
                    total[name][:, -1] += x.T @ (weight * (y - p))
            for name, t in total.items():
                yield pd.DataFrame({"view": name, "at": np.arange(t.size), "value": t.ravel()})

        added = features.mapInPandas(sums, "view string, at int, value double").groupBy("view", "at").agg(
            F.sum("value").alias("value")).collect()
        for name, w in weights.items():
            total = np.zeros(len(w) * (len(w) + 1))
            for r in added:
                if r["view"] == name:
                    total[r["at"]] = r["value"]
            total = total.reshape(len(w), len(w) + 1)
            weights[name] = w + np.linalg.solve(total[:, :-1] + RIDGE * np.eye(len(w)), total[:, -1] - RIDGE * w)
    return weights


def co_train(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: both views' scores, the joint score and ``kept``.

    ``docs`` has doc_id, text, source, lang and n_chars, any of the last four
    null; ``labels`` has doc_id and quality (1 good, 0 bad, else unlabelled).
    Without labels every score is one half.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))
    columns = docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("double").alias("n_chars"))
    # Features are taken before the labels are joined, so no text is shuffled.
    unlabelled = columns.mapInPandas(_features, f"doc_id long, {CONTENT} array<double>, {METADATA} array<double>")
    features = stored(unlabelled.join(known.hint("merge"), "doc_id", "left"), "features")
    sizes = {CONTENT: len(content_features("")), METADATA: len(metadata_features(None, None, None))}

    other = {CONTENT: METADATA, METADATA: CONTENT}
    weights: dict[str, np.ndarray] = {}
    for _ in range(ROUNDS):
        def view_of(name: str, teachers: dict[str, np.ndarray]) -> View:
            def view(rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                y, known = rows["label"], ~np.isnan(rows["label"])
                weight = known.astype(float)
                if teachers:
                    told = _sigmoid(rows[other[name]] @ teachers[other[name]])
                    sure = ~known & ((told >= SURE) | (told <= 1 - SURE))
                    y, weight = np.where(known, y, told.round()), np.where(sure, 0.5, weight)
                return rows[name], np.where(weight > 0, y, 0.0), weight
            return view

        weights = fit_views(features, {name: view_of(name, weights) for name in sizes}, sizes)

    def odds(rows: Rows) -> np.ndarray:
        return np.stack([np.ones(len(rows["label"])), *(rows[n] @ weights[n] for n in sizes)], axis=1)

    def joint(rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known = ~np.isnan(rows["label"])
        return odds(rows), np.where(known, rows["label"], 0.0), known.astype(float)

    def alone(column: int) -> View:
        return lambda rows: (joint(rows)[0][:, [0, column]], *joint(rows)[1:])

    final = fit_views(features, {CONTENT: alone(1), METADATA: alone(2), "joint": joint},
                      {CONTENT: 2, METADATA: 2, "joint": 3})

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            z = odds(_rows(b))
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "content_score": _sigmoid(z[:, [0, 1]] @ final[CONTENT]),
                "metadata_score": _sigmoid(z[:, [0, 2]] @ final[METADATA]),
                "score": _sigmoid(z @ final["joint"])})

    return features.mapInPandas(
        scored, "doc_id long, content_score double, metadata_score double, score double"
    ).withColumn("kept", F.col("score") >= KEEP_FROM)


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from its content and its metadata."""
    return co_train(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
