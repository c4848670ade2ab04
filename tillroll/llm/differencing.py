"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing.

A partial partition is a vector with the bytes of each shard. Starting from one vector
per group, the two with the largest spread are combined again and again, the largest
shard of one onto the smallest of the other, until one vector is left. Groups are dealt
into buckets of bounded size that are differenced in parallel; each bucket leaves one
vector, and those few numbers are differenced once more to place the buckets' shards on
top of each other.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, table


def difference(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions (one row each); returns where each row's slots end up.

    ``result[i, s]`` is the final shard of slot ``s`` of row ``i``.
    """
    count, shards = partials.shape
    sums = {i: row for i, row in enumerate(partials)}
    heap = [(-int(spread), i) for i, spread in enumerate(partials.max(axis=1) - partials.min(axis=1))]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        up, down = np.argsort(sums[a], kind="stable"), np.argsort(-sums[b], kind="stable")
        both = sums.pop(a)[up] + sums.pop(b)[down]
        new = count + len(merges)
        merges.append((a, up.astype(np.int16), b, down.astype(np.int16)))
        sums[new] = both
        heapq.heappush(heap, (-int(both.max() - both.min()), new))
    place = {heap[0][1]: np.arange(shards, dtype=np.int16)} if heap else {}
    for new in range(count + len(merges) - 1, count - 1, -1):
        a, up, b, down = merges[new - count]
        shard = place.pop(new)
        for child, order in ((a, up), (b, down)):
            place[child] = np.empty(shards, dtype=np.int16)
            place[child][order] = shard
    return np.array([place[i] for i in range(count)], dtype=np.int16).reshape(count, shards)


def balanced_groups(groups: DataFrame, key: str, size: str, shards: int, per_bucket: int = 30_000) -> DataFrame:
    """``key`` and ``shard`` for each row of ``groups``, with near-equal sums of ``size``.

    ``key`` must be unique. The driver holds ``shards`` numbers for each ``per_bucket`` groups.
    """
    spark = groups.sparkSession
    buckets = max(1, -(-groups.count() // per_bucket))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "key"], ascending=False)
        sizes = np.zeros((len(frame), shards), dtype=np.int64)
        sizes[:, 0] = frame["size"]
        return frame.assign(slot=difference(sizes)[:, 0])

    key_type = groups.schema[key].dataType.simpleString()
    local = stored(
        groups.select(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"), F.col(key).alias("key"),
                      F.col(size).cast("long").alias("size"))
        .groupBy("bucket").applyInPandas(place, f"bucket long, key {key_type}, size long, slot int"), "bucket-slots")
    sums = local.groupBy("bucket", "slot").agg(F.sum("size").alias("size")).toPandas()
    numbers = sorted(sums["bucket"].unique())
    totals = np.zeros((len(numbers), shards), dtype=np.int64)
    totals[np.searchsorted(numbers, sums["bucket"]), sums["slot"]] = sums["size"]
    placed = difference(totals)
    slots = spark.createDataFrame(
        pd.DataFrame({"bucket": np.repeat(np.array(numbers, dtype=np.int64), shards),
                      "slot": np.tile(np.arange(shards, dtype=np.int32), len(numbers)),
                      "shard": placed.reshape(-1).astype(np.int32)}), "bucket long, slot int, shard int")
    return local.join(slots, ["bucket", "slot"]).select(F.col("key").alias(key), "shard")


def gapless_slots(df: DataFrame, shard: str, order: str, rows: int, per_chunk: int = 50_000) -> DataFrame:
    """Adds ``slot``, numbering the rows of each shard from 0 without gaps.

    Rows are counted in chunks first, so that no task has to number a whole shard.
    """
    chunks = max(1, -(-rows // per_chunk))
    dealt = df.withColumn("chunk", F.pmod(F.xxhash64(order), F.lit(chunks)))
    before = Window.partitionBy(shard).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(shard, "chunk").count().withColumn(
        "start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy(shard, "chunk").orderBy(order)) - 1
    return dealt.withColumn("within", within).join(starts, [shard, "chunk"]).withColumn(
        "slot", F.col("start") + F.col("within")).drop("chunk", "start", "within")


def shard_texts(docs: DataFrame, shards: int, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards; equal texts stay together.

    A document's size is its text in UTF-8 plus ``overhead`` bytes. A null text counts as
    empty. Columns: ``id_col``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``.
    """
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    sized = stored(docs.select(
        F.col(id_col), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key")), "sized-texts")
    groups = stored(sized.groupBy("text_key").agg(F.sum("size").alias("size")), "text-sizes")
    placed = stored(sized.join(balanced_groups(groups, "text_key", "size", shards), "text_key").drop("text_key"), "sharded-texts")
    return gapless_slots(placed, "shard", id_col, placed.count()).select(
        id_col, "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard_texts(table(spark, folder, "documents"), 40)
