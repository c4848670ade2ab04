"""Text quality by logistic regression on hashed word n-grams.

Words and pairs of words are hashed into one vector of weights, both as written and as
shapes: which kinds of characters a word holds, and whether it repeats the word before.
Shapes let the model judge words it has never met. Weights are learned with
follow-the-regularised-leader (FTRL-Proximal) updates, which keep most of them at zero,
and a text's score is a sparse dot product over all its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import EXACT, SPACE, mix, slices, words
from tillroll.llm.sampling import fold, labelled_sample
from tillroll.llm.storage import table

BITS = 18

#: one bit for each kind of character: lower case, upper case, digit, not ASCII, or one of 12 sets of marks
_KINDS = np.array([0 if SPACE[c] else 1 << (0 if 97 <= c < 123 else 1 if 65 <= c < 91 else 2 if 48 <= c < 58 else 3 if c > 127
                                            else 4 + c % 12) for c in range(256)], dtype=np.uint64)


def ngrams(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features, first of each row): five hashed n-grams for every word of every row."""
    hashes, starts, first = words(content, bounds, EXACT)
    if not len(hashes):
        return np.zeros(0, np.int64), first
    shapes = mix(np.bitwise_or.reduceat(_KINDS[content], starts))
    opening = first[:-1][first[:-1] < first[1:]]
    before, shape_before = np.r_[hashes[:1], hashes[:-1]], np.r_[shapes[:1], shapes[:-1]]
    repeats = (before == hashes).astype(np.uint64)
    before[opening] = shape_before[opening] = repeats[opening] = 0
    grams = np.stack([hashes, mix(hashes + before * np.uint64(3)), shapes + np.uint64(5), mix(shapes * np.uint64(7) + shape_before),
                      mix(repeats + np.uint64(11))], axis=1)
    return (mix(grams.reshape(-1)) >> np.uint64(64 - BITS)).astype(np.int64), first * 5


def fit_quality(sample: DataFrame, passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights, the bias last, from a bounded ``sample`` (text, label 0 or 1, draw)."""
    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["draw", "doc_id"])
        rows = []
        for row, content, bounds in slices(pa.array(frame["text"], pa.large_string())):
            features, first = ngrams(content, bounds)
            for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                index, counts = np.unique(features[a:b], return_counts=True)
                rows.append((np.r_[index, 1 << BITS], np.r_[counts * 5 / max(1, b - a), 1.0], frame["label"].iloc[row + k]))
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        weight = lambda z, n: np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
        for _ in range(passes):
            for index, values, label in rows:
                w = weight(z[index], n[index])
                gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
                z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / alpha * w
                n[index] += gradient**2
        return pd.DataFrame({"weights": [weight(z, n).tobytes()]})

    found = sample.groupBy().applyInPandas(learn, "weights binary").collect()
    return np.frombuffer(found[0]["weights"]) if found else np.zeros((1 << BITS) + 1)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) for every text; null and empty texts get the bias alone."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content, bounds in slices(batch.column("text")):
                features, first = ngrams(content, bounds)
                full = np.flatnonzero(first[:-1] < first[1:])
                total = np.full(len(bounds) - 1, weights[-1])
                if len(full):
                    total[full] += 5 * np.add.reduceat(weights[features], first[full]) / (first[1:] - first[:-1])[full]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(total)), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def score_document_quality(spark: SparkSession, folder: str, sample_rows: int = 8000) -> DataFrame:
    """The quality of every document, learned from at most ``sample_rows`` labels of four folds in five."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(labelled_sample(docs, labels, sample_rows))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
