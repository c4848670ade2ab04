"""Similarity join of documents on word shingles, with PartEnum signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Sets of similar size fall into the same size band. For each band the hash
domain of shingles is cut into groups of parts, and each group gives one signature for
each subset that leaves out one of its parts. Two linked sets differ in so few shingles
that some groups hold at most one difference, so at least two signatures are shared;
sets that share none are never compared. Equal sets are collapsed to one class first.

Only connections matter for groups of near copies: a bucket of equal signatures is
compared with a few pivots at a time, pairs already connected are skipped, and the rest
of the bucket goes into the next pass, until no bucket joins two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.hashing import mix, shingles, slices, words
from tillroll.llm.storage import stored, stored_lean, table

PARTS = 2  # of a group; more parts tell sets apart better, but give more signatures
SKETCH = 8  # 64-bit integers
BROADCAST_ROWS = 1_000_000
PIVOTS = 8  # of a bucket in the first pass; eight times as many in each later one


def differences(size: int, percent: int) -> int:
    """Most shingles in which a linked set can differ from a set of ``size``."""
    largest = size * 100 // percent
    return (100 - percent) * (size + largest) // (100 + percent)


def _groups(total: int, percent: int) -> int:
    """Groups of a band of sets up to ``total``: more than can hold two differences, and some to spare."""
    return int((differences(total, percent) // 2 + 1) * 1.15) + 3


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of sorted distinct 64-bit ``hashes``.

    A set in band ``b`` has up to 2**b shingles, and is also enumerated for the next band
    when a linked set may lie there. It enumerates groups in order until more of them have
    shingles in two parts than a linked set can spoil. Of two linked sets, the one that stops
    first finds two of its signatures in the other. Where a set has too few such groups, all
    are enumerated and its smallest hashes become signatures as well: two linked sets of that
    kind share some of those. Two linked sets that differ always share at least two signatures.
    """
    size = len(hashes)
    band, found = (size - 1).bit_length(), []
    top, needed = hashes >> np.uint64(32), differences(size, percent) // 2 + 2
    for b in (band, band + 1) if size * 100 // percent > 1 << band else (band,):
        groups = _groups(1 << b, percent)
        part = (top * np.uint64(groups * PARTS)) >> np.uint64(32)
        at = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        content = np.zeros(groups * PARTS, dtype=np.uint64)
        content[part[at].astype(np.int64)] = mix(np.add.reduceat(mix(hashes), at) + mix(part[at] + np.uint64(b << 40)))
        content = content.reshape(groups, PARTS)
        rich = np.cumsum(np.count_nonzero(content, axis=1) > 1)
        content = content[:np.searchsorted(rich, needed) + 1]
        rest = content.sum(axis=1, dtype=np.uint64)[:, None] - content  # each subset of a group that leaves out one part
        found.append(mix(rest[rest != 0]))
        if rich[-1] < needed:
            found.append(mix(hashes[:size - -(-percent * size // 100) + 2] + np.uint64(b)))
    return np.concatenate(found)


def parity(hashes: np.ndarray, bits: int | None = None) -> bytes:
    """One bit for each residue of the hashes, set if an odd number of them has it; by default a bit a shingle or more."""
    bits = bits or 1 << max(6, len(hashes).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def least_differences(a: bytes, b: bytes) -> int:
    """Two sets differ in at least as many shingles as their parities do in bits."""
    short, long = sorted((a, b), key=len)
    folded, size = int.from_bytes(long, "little"), 8 * len(long)
    while size > 8 * len(short):
        size //= 2
        folded = folded >> size ^ folded & (1 << size) - 1
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def shingle_sets(docs: DataFrame, size: int, columns: dict[str, str], percent: int = 100) -> DataFrame:
    """``id``, ``n`` and the asked for ``columns`` (name to type) of the shingle sets of ``docs`` (id, text).

    ``keys`` are two integers, equal for equal sets; ``signatures`` are those for ``percent``;
    ``hashes`` are the shingles, ``parity`` their parity and ``sketch`` a short one of fixed size.
    """
    build = {
        "keys": lambda s: [int(mix(s + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2)],
        "signatures": lambda s: (signatures(s, percent) if len(s) else s).view(np.int64),
        "hashes": lambda s: s.view(np.int64),
        "parity": parity,
        "sketch": lambda s: np.frombuffer(parity(s, 64 * SKETCH), dtype=np.int64),
    }

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content, bounds in slices(batch.column("text")):
                hashes, _, first = words(content, bounds)
                sets = shingles(hashes, first, size)
                values = [pa.array([build[name](s) for s in sets], pa.binary() if kind == "binary" else pa.list_(pa.int64()))
                          for name, kind in columns.items()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *values], ["id", "n", *columns])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        describe, ", ".join([f"id {kind}", "n long", *[f"{name} {kind}" for name, kind in columns.items()]]))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets reach the threshold: a bound from the parities first, then the sets themselves."""
    def close(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            least = np.array([least_differences(x, y) for x, y in zip(frame["x"], frame["y"], strict=True)], dtype=np.int64)
            yield frame.loc[(100 + percent) * least <= (100 - percent) * frame["n"].to_numpy(), ["a", "b"]]

    def alike(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(frame["x"], frame["y"], strict=True)], dtype=np.int64)
            yield frame.loc[100 * both >= percent * (frame["n"].to_numpy() - both), ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    for value, keep in (("parity", close), ("hashes", alike)):
        # sets are wide and most are in no pair of a later pass, so only those needed are shuffled
        ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ends")
        needed = sets.join(_small(ends), "id", "left_semi")
        left = needed.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col(value).alias("x"))
        right = needed.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col(value).alias("y"))
        pairs = stored_lean(pairs.join(left, "a").join(right, "b").select(
            "a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "x", "y").mapInPandas(keep, f"a {kind}, b {kind}"), "similar")
    return pairs


def _across(pairs: DataFrame, components: DataFrame | None) -> DataFrame:
    """The ``pairs`` whose ends are not yet in one component."""
    if components is None:
        return pairs
    end = lambda side: components.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    joined = pairs.join(end("a"), "a", "left").join(end("b"), "b", "left")
    return joined.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _small(ids: DataFrame) -> DataFrame:
    """A written table of ids, sent to every task if it has few enough rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _distinct_buckets(shared: DataFrame) -> DataFrame:
    """One bucket (signature, id) of those with the same members: near copies share many signatures, and each gives the same pairs."""
    members = shared.groupBy("signature").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("mark"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("other_mark"))
    kept = members.filter("size > 1").groupBy("size", "mark", "other_mark").agg(F.min("signature").alias("signature"))
    return shared.join(kept, "signature", "left_semi")


def _components_of(buckets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Components among classes that share a bucket (signature, id), or None without links."""
    buckets = stored(buckets, "buckets")
    found = stored(buckets.select("id").distinct(), "candidates")
    if not found.head(1):
        return None
    sets = stored_lean(shingle_sets(docs.join(_small(found), "id", "left_semi"), size, {
        "parity": "binary", "sketch": "array<long>", "hashes": "array<long>"}), "candidate-sets")
    buckets = stored(buckets.join(sets.select("id", "n", "sketch"), "id").withColumn("component", F.col("id")), "buckets")
    components, pivots = None, PIVOTS
    while True:
        ranked = buckets.withColumn("rank", F.row_number().over(Window.partitionBy("signature").orderBy("id")))
        first = ranked.filter(F.col("rank") <= pivots).select("signature", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"),
                                                           F.col("component").alias("component_a"))
        least = sum(F.bit_count(F.get("sketch", F.lit(k)).bitwiseXOR(F.get("sketch_a", F.lit(k)))) for k in range(SKETCH))
        close = ((100 + percent) * least <= (100 - percent) * (F.col("n") + F.col("n_a"))) & (
            100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a"))
        apart = F.col("component") != F.col("component_a")
        pairs = stored(buckets.withColumnRenamed("id", "b").join(first, "signature").filter(
            (F.col("a") < F.col("b")) & apart & close).select("a", "b").distinct(), "candidate-pairs")
        # most members of a group link to its first pivot; only pairs that this leaves apart are compared after it
        for step in (pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), pairs):
            links = _linked(_across(step, components), sets, percent)
            if links.head(1):
                if components is not None:
                    links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
                components = stored(connected_components(links), "components")
        rest = ranked.filter(F.col("rank") > pivots).drop("rank", "component")
        if components is None:
            rest = rest.withColumn("component", F.col("id"))
        else:
            rest = rest.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
                "component", F.coalesce("component", "id"))
        split = rest.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        buckets = stored(rest.join(split, "signature", "left_semi").select("signature", "id", "n", "sketch", "component"), "buckets")
        if not buckets.head(1):
            return components
        pivots *= 8


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at least ``percent``
    Jaccard similarity, itself included. Documents without words link with nothing.
    ``id_col`` must be unique; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = stored_lean(shingle_sets(texts, shingle_words, {"keys": "array<long>"}), "set-keys").select(
        "id", "n", F.col("keys")[0].alias("key_a"), F.col("keys")[1].alias("key_b"))
    key = ["n", "key_a", "key_b"]
    classes = stored(keyed.filter("n > 0").groupBy(*key).agg(F.min("id").alias("class")), "set-classes")
    copies = stored(keyed.join(classes, key).filter("id != class").select("id"), "set-copies")
    signed = shingle_sets(texts.join(_small(copies), "id", "left_anti"), shingle_words, {"signatures": "array<long>"}, percent)
    ends = Window.partitionBy("signature").orderBy("id")
    rows = signed.select(F.explode("signatures").alias("signature"), "id").withColumn(
        "shared", F.lag("id").over(ends).isNotNull() | F.lead("id").over(ends).isNotNull())
    shared = stored_lean(rows.filter("shared").select("signature", "id"), "shared-signatures")
    buckets = stored(shared.join(shared.groupBy("id").count().filter("count > 1"), "id", "left_semi").select("signature", "id"), "buckets")
    components = _components_of(_distinct_buckets(buckets), texts, shingle_words, percent)
    members = keyed.join(classes, key, "left")
    if components is None:
        component = F.col("class")
    else:
        members = members.join(components, members["class"] == components["node"], "left")
        component = F.coalesce("component", "class")
    return members.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce(component, "id").alias("component_id"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, linked at 85 % similarity of their four-word shingles."""
    return similar_groups(table(spark, folder, "documents"), 4, 85)
