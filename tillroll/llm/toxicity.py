"""Toxicity by gradient-boosted trees on a few dense features, with calibrated scores.

A lexicon of offensive words and word beginnings is learned from labelled texts;
beginnings catch compounds and inflected forms. Each text is then described by how densely it uses the lexicon, how often next to a second-person pronoun, and by its
rates of capitals, marks and disguised spellings. Spark's boosted trees score those
features, and isotonic regression turns their scores into probabilities. Lexicon, trees
and calibration each learn from their own part of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import FOLDED, slices, stems, words
from tillroll.llm.sampling import fold, labelled_sample
from tillroll.llm.storage import stored, table

FEATURES = ["hits", "density", "near_you", "capitals", "exclamations", "marks", "disguised"]
#: second-person pronouns in English, German, French and Spanish
PRONOUNS = "you your yours you're u ur du dich dir dein deine ihr euch tu toi te vous ton ta votre tú usted ustedes tus"
NEAR = 5
STEMS = (4, 5, 6)

#: characters that stand for letters in disguised spellings
_DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "*": "*"}
_VALUES = FOLDED.copy()
for _mark, _letter in _DISGUISES.items():
    _VALUES[ord(_mark)] = FOLDED[ord(_letter)]
_CODES = np.arange(256)
_LETTER = ((_CODES | 32) > 96) & ((_CODES | 32) < 123) | (_CODES > 127)
_BREAKS = ~(_LETTER | np.isin(_CODES, [ord(c) for c in _DISGUISES]))
_KIND = np.where(_LETTER, 1, np.where(_BREAKS, 0, 2)).astype(np.uint8)


def _tokens(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return words(content, bounds, _VALUES, _BREAKS)


def _forms(content: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each word's hash and those of its beginnings of ``STEMS`` bytes, one row per form."""
    return np.stack([hashes, *[stems(content, starts, size, _VALUES, _BREAKS) for size in STEMS]])


def _hashed(text: str) -> np.ndarray:
    content = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.sort(_tokens(content, np.array([0, len(content)]))[0])


def _within(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def learn_lexicon(sample: DataFrame, odds: float = 8.0, texts: int = 5) -> np.ndarray:
    """Hashes of words at least ``odds`` times as frequent in toxic texts, in ``texts`` of them or more."""
    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        found: dict[int, list[np.ndarray]] = {0: [], 1: []}
        labels = frame["label"].to_numpy()
        for row, content, bounds in slices(pa.array(frame["text"], pa.large_string())):
            hashes, starts, first = _tokens(content, bounds)
            forms = _forms(content, hashes, starts)
            for k in range(len(bounds) - 1):
                found[int(labels[row + k])].append(np.unique(forms[:, first[k]:first[k + 1]]))
        count = lambda label: np.unique(np.concatenate(found[label] or [np.zeros(0, np.uint64)]), return_counts=True)
        (toxic, often), (clean, other) = count(1), count(0)
        elsewhere = np.zeros(len(toxic))
        if len(clean):
            at = np.minimum(np.searchsorted(clean, toxic), len(clean) - 1)
            elsewhere = np.where(clean[at] == toxic, other[at], 0)
        ratio = (often / max(1, len(found[1]))) / ((elsewhere + 0.5) / max(1, len(found[0])))
        return pd.DataFrame({"word": toxic[(often >= texts) & (ratio >= odds)].view(np.int64)})

    rows = sample.groupBy().applyInPandas(learn, "word long").toPandas()
    return np.sort(rows["word"].to_numpy(dtype=np.int64).view(np.uint64))


def describe(docs: DataFrame, lexicon: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``FEATURES`` of every text; a null or empty text has zeros."""
    pronouns = _hashed(PRONOUNS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content, bounds in slices(batch.column("text")):
                hashes, starts, first = _tokens(content, bounds)
                per_text = lambda flags, at: np.diff(np.r_[0, np.cumsum(flags)][at]).astype(float)
                offensive = _within(_forms(content, hashes, starts).reshape(-1), lexicon).reshape(1 + len(STEMS), -1).any(axis=0)
                said_to = np.r_[0, np.cumsum(_within(hashes, pronouns))]
                place = np.arange(len(hashes))
                text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                low, high = np.maximum(place - NEAR, first[:-1][text_of]), np.minimum(place + NEAR + 1, first[1:][text_of])
                near = offensive & (said_to[high] > said_to[low])
                kinds = np.bitwise_or.reduceat(_KIND[content], starts) if len(starts) else np.zeros(0, np.uint8)
                count, size = np.maximum(1, np.diff(first)), np.maximum(1, np.diff(bounds))
                hits = per_text(offensive, first)
                columns = [np.log1p(hits), hits / count, per_text(near, first) / count, per_text((content > 64) & (content < 91), bounds) / size,
                           per_text(content == 33, bounds) / size, per_text((content > 32) & (_KIND[content] != 1), bounds) / size,
                           per_text(kinds == 3, first) / count]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(count)), *map(pa.array, columns)], ["id", *FEATURES])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        build, f"id {kind}, " + ", ".join(f"{name} double" for name in FEATURES)).withColumnRenamed("id", id_col)


def _margin(trees: PipelineModel, described: DataFrame) -> DataFrame:
    scored = trees.transform(described).withColumn("margin", vector_to_array("rawPrediction")[1])
    return scored.drop("vector", "rawPrediction", "probability", "prediction")


def fit_trees(sample: DataFrame, lexicon: np.ndarray) -> tuple[PipelineModel, IsotonicRegressionModel]:
    """Boosted trees and their calibration, from two parts of ``sample`` (doc_id, text, label, draw).

    If one part has no row, both learn from the whole sample, which must not be empty.
    """
    described = stored(describe(sample, lexicon).join(sample.select("doc_id", F.col("label").cast("double"), "draw"), "doc_id"), "features")
    parts = [described.filter("draw < 0.75"), described.filter("draw >= 0.75")]
    if not all(part.head(1) for part in parts):
        parts = [described, described]
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="vector"),
        GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=1),
    ]).fit(parts[0].coalesce(1))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(_margin(trees, parts[1]))
    return trees, calibration


def score_document_toxicity(spark: SparkSession, folder: str, sample_rows: int = 12000) -> DataFrame:
    """The toxicity of every document, learned from at most ``sample_rows`` labels of two folds in three.

    Without any label to learn from, every score is 0.5.
    """
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    sample = labelled_sample(docs, labels, sample_rows)
    if sample.head(1):
        lexicon, rest = learn_lexicon(sample.filter("draw < 0.4")), sample.filter("draw >= 0.4")
        trees, calibration = fit_trees(rest if rest.head(1) else sample, lexicon)
        scored = calibration.transform(_margin(trees, describe(docs, lexicon)))
    else:
        scored = docs.withColumn("score", F.lit(0.5))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
