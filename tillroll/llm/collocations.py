"""Phrases whose words occur together more often than chance, by multikey quicksort of suffixes.

Every word starts a suffix of up to five words, which ends with its piece of text. Suffixes
go to tasks by their two leading words. How many have each pair of leading words is counted
first, so those of an infrequent pair are abandoned before they travel, and a suffix is cut
where an infrequent pair comes. A task sorts its suffixes with three-way partitions: those
equal in a word form the partition of one more depth, whose size is the count of a phrase,
and partitions smaller than the least count are abandoned.

Words are 64-bit hashes, different for each language; only words of found phrases get their text back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.hashing import FOLDED, mix, slices, words
from tillroll.llm.storage import stored, table

DEPTH = 5
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
BREAKS = PIECE_ENDS | np.isin(np.arange(256), [9, 32])
WORDS_HELD = 4_000_000  # words that a task collapses at once
SUFFIXES_HELD = 1_000_000
BUCKET = 500_000  # suffixes that one task sorts at once
SLOTS = 1 << 21  # of 64 bits
COLUMNS = [f"w{k}" for k in range(DEPTH)]
EXACT = "decimal(38,0)"


def _language_words(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(language, words, whether the next word is in the same piece, where words start, bytes) of slices of a batch."""
    for lang in batch.column("lang").unique():
        texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
        salt = mix(np.frombuffer(np.int64(hash_text(lang.as_py())).tobytes(), dtype=np.uint64))
        for _, content, bounds in slices(texts):
            hashes, starts, first = words(content, bounds, FOLDED, BREAKS)
            piece = np.cumsum(PIECE_ENDS[content])[starts] + np.repeat(np.arange(len(bounds) - 1), np.diff(first))
            yield lang.as_py(), mix(hashes + salt), np.r_[piece[1:] == piece[:-1], np.zeros(min(1, len(piece)), dtype=bool)], starts, content


def hash_text(text: str) -> int:
    """A number for a text, the same in every process."""
    hashes = words(np.frombuffer(text.encode() + b"\0", dtype=np.uint8), np.array([0, len(text.encode()) + 1]), breaks=np.zeros(256, dtype=bool))[0]
    return int(hashes.view(np.int64)[0])


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Keys of each word with the next one; the last is paired with nothing."""
    return mix(hashes * np.uint64(3) + np.r_[hashes[1:], np.zeros(min(1, len(hashes)), dtype=np.uint64)])


def _counted(batches: Iterator[tuple[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """(lang, key, n) of the keys that come by language, collapsed in runs of bounded size."""
    held: dict[str, list[np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, keys in held.items():
            found, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(found), dtype=np.int8))), pa.array(found.view(np.int64)), pa.array(n)],
                                             ["lang", "key", "n"])
        held.clear()

    size = 0
    for lang, keys in batches:
        held.setdefault(lang, []).append(keys)
        size += len(keys)
        if size > WORDS_HELD:
            yield from flush()
            size = 0
    yield from flush()


class KeySet:
    """A bitmap of fixed size that holds all given keys, and may seem to hold others."""

    def __init__(self, keys: DataFrame, column: str):
        bits = keys.groupBy(F.shiftrightunsigned(column, 43).alias("slot")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, CAST({column} & 63 AS INT))")).alias("bits")).toPandas()
        self.bits = np.zeros(SLOTS, dtype=np.uint64)
        self.bits[bits["slot"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64).view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        return (self.bits[(keys >> np.uint64(43)).astype(np.int64)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def sort_suffixes(suffixes: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of two or more words with which suffixes of a total weight of ``least`` start, and their weights.

    ``suffixes`` has a row each, filled up with zeros. Only row numbers are moved.
    """
    found, counts = [], []
    open_parts = [(np.arange(len(suffixes)), 0)] if len(suffixes) else []
    while open_parts:
        rows, depth = open_parts.pop()
        values = suffixes[rows, depth]
        pivot = values[len(values) // 2]
        for part, deeper in ((rows[values < pivot], 0), (rows[values > pivot], 0), (rows[values == pivot], 1)):
            weight = int(weights[part].sum())
            if not len(part) or weight < least or deeper and not pivot:
                continue
            if deeper and depth:
                found.append(np.where(np.arange(suffixes.shape[1]) <= depth, suffixes[part[0]], 0))
                counts.append(weight)
            if depth + deeper < suffixes.shape[1]:
                open_parts.append((part, depth + deeper))
    return np.array(found, dtype=suffixes.dtype).reshape(-1, suffixes.shape[1]), np.array(counts, dtype=np.int64)


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(``words``, ``f``, ``text``) of the phrases of up to five words that occur ``least`` times, and (``lang``, ``n``).

    ``docs`` has ``text`` and ``lang``, never null. ``text`` is there for single words.
    """
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted((lang, hashes) for batch in batches for lang, hashes, *_ in _language_words(batch))

    single = stored(docs.mapInArrow(count_words, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")), "word-counts")
    often = single.filter(F.col("n") >= least)
    known = KeySet(often, "key")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs():
            for batch in batches:
                for _, hashes, goes_on, *_ in _language_words(batch):
                    common = known.has(hashes)
                    yield "", _pairs(hashes)[goes_on & common & np.r_[common[1:], common[:0], np.zeros(min(1, len(common)), dtype=bool)]]
        for counted in _counted(pairs()):
            yield counted.select(["key", "n"])

    leading = stored(docs.mapInArrow(count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "pair-counts")
    total = leading.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, -(-total // BUCKET))
    followed = KeySet(leading, "key")
    # leading words of more suffixes than a task sorts at once: at most one for each bucket
    hot = np.array([row["key"] for row in leading.filter(F.col("n") > BUCKET).collect()], dtype=np.int64).view(np.uint64)

    def collapse(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        whole = np.zeros(len(rows), dtype=np.uint64)
        for k in range(DEPTH):
            whole = mix(whole * np.uint64(3) + rows[:, k])
        _, at, n = np.unique(whole, return_index=True, return_counts=True)
        rows, whole = rows[at], whole[at]
        lead = mix(rows[:, 0] * np.uint64(3) + rows[:, 1])
        bucket = (lead % np.uint64(buckets)).astype(np.int64)
        bucket = np.where(np.isin(lead, hot), -1 - (whole % np.uint64(buckets)).astype(np.int64), bucket)
        return pa.RecordBatch.from_arrays([pa.array(bucket), *[pa.array(rows[:, k].view(np.int64)) for k in range(DEPTH)], pa.array(n),
                                           pa.nulls(len(rows), pa.string())], ["bucket", *COLUMNS, "n", "text"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, named = [], 0, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            for _, hashes, goes_on, starts, content in _language_words(batch):
                follows = goes_on & followed.has(_pairs(hashes))
                at = np.flatnonzero(follows)
                rows, going = np.zeros((len(at), DEPTH), dtype=np.uint64), np.ones(len(at), dtype=bool)
                rows[:, 0] = hashes[at]
                for k in range(1, DEPTH):
                    going = going & follows[np.minimum(at + k - 1, len(follows) - 1)]
                    rows[going, k] = hashes[at[going] + k]
                held.append(rows)
                size += len(rows)
                used = np.union1d(at, at + 1)
                new, first = np.unique(hashes[used], return_index=True)
                unnamed = ~np.isin(new, named)
                new, first = new[unnamed], used[first[unnamed]]
                if len(new):
                    named = np.union1d(named, new)
                    ends = np.flatnonzero(np.r_[BREAKS[content], True])
                    stops = np.minimum(ends[np.searchsorted(ends, starts[first])], np.r_[starts[1:], len(content)][first])
                    texts = [bytes(content[a:b]).lower().decode() for a, b in zip(starts[first].tolist(), stops.tolist(), strict=True)]
                    none = pa.array(np.zeros(len(new), dtype=np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array((new % np.uint64(buckets)).astype(np.int64)), pa.array(new.view(np.int64)), *[none] * DEPTH,
                                                      pa.array(texts)], ["bucket", *COLUMNS, "n", "text"])
                if size > SUFFIXES_HELD:
                    yield collapse(held)
                    held, size = [], 0
        if held:
            yield collapse(held)

    def sort(frame: pd.DataFrame) -> pd.DataFrame:
        named = frame[frame["text"].notna()].drop_duplicates("w0")
        rows = frame[frame["text"].isna()]
        phrases, counts = sort_suffixes(rows[COLUMNS].to_numpy(), rows["n"].to_numpy(), 1 if frame["bucket"].iloc[0] < 0 else least)
        return pd.concat([pd.DataFrame({"words": [phrase[phrase != 0] for phrase in phrases], "f": counts, "text": None}),
                          pd.DataFrame({"words": [[word] for word in named["w0"]], "f": 0, "text": named["text"]})])

    kinds = ", ".join(f"{name} long" for name in ["bucket", *COLUMNS, "n"])
    parts = docs.mapInArrow(send, f"{kinds}, text string").groupBy("bucket").applyInPandas(sort, "words array<long>, f long, text string")
    counted = parts.unionByName(often.select(F.array("key").alias("words"), F.col("n").alias("f"), F.lit(None).cast("string").alias("text")))
    phrases = stored(counted.groupBy("words").agg(F.sum("f").alias("f"), F.max("text").alias("text")).filter(F.col("f") >= least), "phrases")
    named = phrases.join(often.select(F.array("key").alias("first"), "lang"), F.slice("words", 1, 1) == F.col("first")).drop("first")
    return stored(named, "phrases"), single.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 100, within_percent: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language of ``docs`` (``text``, ``lang``).

    A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r``
    times, and ``n`` words are counted in the language: ``score`` is 1000 a n / (l r), rounded
    down, of the cut that gives the least. A phrase within a longer one is left out if that
    has ``within_percent`` of its occurrences. Words are compared without the case of A-Z; a
    null text is empty and a null language is ``und``. Without frequent phrases there are no rows.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    phrases, languages = frequent_phrases(texts, least)
    candidates = phrases.filter(F.size("words") > 1).drop("text")
    longer = candidates.filter(F.size("words") > 2).select("f", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.slice("words", at, size))))).alias("words"))
    covered = longer.groupBy("words").agg(F.max("f").alias("f_longer"))
    kept = candidates.join(covered, "words", "left").filter(
        F.col("f_longer").isNull() | (100 * F.col("f_longer") < within_percent * F.col("f"))).drop("f_longer")
    part = lambda words, f: phrases.select(F.col("words").alias(words), F.col("f").alias(f))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, DEPTH).alias("right"))
    product = lambda *names: " * ".join(f"CAST({name} AS {EXACT})" for name in names)
    scored = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right").join(languages, "lang").withColumn(
        "score", F.expr(f"({product('1000', 'f', 'n')}) DIV ({product('l', 'r')})"))
    best = scored.groupBy("words", "lang").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"), F.first("f").alias("a"))
    text = phrases.filter("text IS NOT NULL").select(F.col("words")[0].alias("word"), "text")
    spelt = best.select("*", F.posexplode("words").alias("at", "word")).join(text, "word").groupBy("words", "lang").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase"),
        F.first("cut").alias("cut"), F.first("a").alias("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return spelt.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of each language over all documents."""
    return collocations(table(spark, folder, "documents"))
