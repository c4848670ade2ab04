"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts counts which byte followed. A context is as long
as the text supports, up to ``ORDER`` bytes: it grows by a byte where the longer context is
frequent enough. A byte costs the code length that PPM with escape method C and exclusion
gives it: it is coded in the longest context that has seen it, after an escape from each
longer one. Counts are frozen after training, so the cost of each byte in its context and of
each escape is known beforehand. The language that codes a text shortest is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import slices
from tillroll.llm.sampling import fold, sample_of_each_label
from tillroll.llm.storage import table

ORDER = 4
NODES = 50_000  # a context has a node if at least one in so many bytes follows it, so no depth of a tree has more nodes
UNDETERMINED = "und"
BLANK = np.uint64(32)
BYTE = np.uint64(8)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def grams(content: np.ndarray, bounds: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Per byte: itself in the lowest eight bits and the ``order`` bytes before it above; texts start after blanks."""
    before = content.astype(np.uint64)
    packed, starts = before.copy(), bounds[:-1][bounds[:-1] < bounds[1:]]
    for k in range(1, order + 1):
        before = np.r_[BLANK, before[:-1]]
        before[starts] = BLANK
        packed |= before << np.uint64(8 * k)
    return packed


def _shortened(packed: np.ndarray, order: int) -> np.ndarray:
    return packed & np.uint64((1 << 8 * (order + 1)) - 1)


def context_tree(texts: pa.Array) -> list[tuple[pd.Series, pd.Series]]:
    """For each order from 0: bits of each byte seen in a context, and bits added by an escape from each context."""
    least = max(2, sum(len(content) for _, content, _ in slices(texts)) // NODES)
    tree, contexts, shorter = [], pd.Index([0], dtype=np.uint64), None
    for order in range(ORDER + 1):
        counted = []
        for _, content, bounds in slices(texts):
            packed = grams(content, bounds, order)
            seen, times = np.unique(packed[contexts.get_indexer(packed >> BYTE) >= 0], return_counts=True)
            counted.append(pd.Series(times, pd.Index(seen, dtype=np.uint64)))
        counts = pd.concat(counted).groupby(level=0).sum()
        packed = counts.index.to_numpy(np.uint64)
        chance = shorter.to_numpy()[shorter.index.get_indexer(_shortened(packed, order - 1))] if order else np.full(len(packed), 1 / 256)
        nodes = pd.DataFrame({"count": counts.to_numpy(), "chance": chance}).groupby(packed >> BYTE)
        total, kinds, left = nodes["count"].sum(), nodes["count"].size(), 1 - nodes["chance"].sum()
        escape = kinds.where(kinds < 256, 0)
        rest = (escape / (total + escape) / left).where(escape > 0, 1.0)
        shorter = counts / (total + escape).reindex(packed >> BYTE).to_numpy()
        tree.append((-np.log2(shorter), -np.log2(rest)))
        contexts = counts.index[counts.to_numpy() >= least]
    return tree


def code_lengths(tree: list[tuple[pd.Series, pd.Series]], packed: np.ndarray) -> np.ndarray:
    """Bits of each of the ``grams`` ``packed``."""
    bits, open_ = np.zeros(len(packed)), np.arange(len(packed))
    for order in range(ORDER, -1, -1):
        seen, escapes = tree[order]
        wanted = _shortened(packed[open_], order)
        at = seen.index.get_indexer(wanted)
        bits[open_[at >= 0]] += seen.to_numpy()[at[at >= 0]]
        open_, wanted = open_[at < 0], wanted[at < 0]
        at = escapes.index.get_indexer(wanted >> BYTE)
        bits[open_[at >= 0]] += escapes.to_numpy()[at[at >= 0]]
    bits[open_] += 8
    return bits


def fit_languages(sample: DataFrame) -> tuple[list[str], list[list[tuple[pd.Series, pd.Series]]]]:
    """Languages of a bounded ``sample`` (text, label) and their context trees, whose size is bounded by ``NODES``."""
    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [part for level in context_tree(pa.array(frame["text"], pa.large_string())) for part in level]
        return pd.DataFrame({
            "label": frame["label"].iloc[0], "part": range(len(parts)),
            "packed": [part.index.to_numpy(np.uint64).tobytes() for part in parts],
            "bits": [part.to_numpy(np.float32).tobytes() for part in parts]})

    rows = sample.groupBy("label").applyInPandas(learn, "label string, part int, packed binary, bits binary").collect()
    trees: dict[str, list[pd.Series]] = {}
    for row in sorted(rows, key=lambda row: (row["label"], row["part"])):
        trees.setdefault(row["label"], []).append(pd.Series(
            np.frombuffer(row["bits"], np.float32), pd.Index(np.frombuffer(row["packed"], np.uint64))))
    return list(trees), [list(zip(parts[::2], parts[1::2], strict=True)) for parts in trees.values()]


def identify(docs: DataFrame, languages: list[str], trees: list[list[tuple[pd.Series, pd.Series]]],
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score``, the share of the best language among all, and ``has_letter`` for every text.

    A null text or one without any letter is ``und`` with score 0, as is every text if no
    language was learned.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, content, bounds in slices(texts):
                size = len(bounds) - 1
                best, share, letters = np.full(size, -1), np.zeros(size), np.zeros(size, dtype=bool)
                full = np.flatnonzero(bounds[:-1] < bounds[1:])
                if len(full):
                    letters[full] = np.maximum.reduceat(_LETTER[content], bounds[full])
                    for at in full[~letters[full]]:
                        letters[at] = any(map(str.isalpha, texts[row + int(at)].as_py()))
                if len(full) and languages:
                    which, distinct = pd.factorize(grams(content, bounds))  # each gram is looked up once
                    bits = np.array([np.add.reduceat(code_lengths(tree, distinct)[which], bounds[full]) for tree in trees])
                    best[full] = bits.argmin(axis=0)
                    share[full] = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
                    best[~letters], share[~letters] = -1, 0
                named = [languages[k] if k >= 0 else UNDETERMINED for k in best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, size), pa.array(named, pa.string()), pa.array(share), pa.array(letters)],
                    ["id", "lang_pred", "score", "has_letter"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"id {kind}, lang_pred string, score double, has_letter boolean").withColumnRenamed("id", id_col)


def identify_documents(spark: SparkSession, folder: str, sample_rows: int = 8000) -> DataFrame:
    """The language of every document, learned from at most ``sample_rows`` documents of each language in three folds of four."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    sample = sample_of_each_label(docs, docs.filter(~held_out).select("doc_id", F.col("lang").alias("label")), sample_rows)
    return identify(docs, *fit_languages(sample)).drop("has_letter").withColumn("held_out", held_out)
