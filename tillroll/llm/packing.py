"""Best-fit packing of documents into training sequences, under conflicts.

Bins are kept in order of the room they have left. A document goes into the tightest bin
that it fits and that it does not conflict with: the search starts at the first bin with
enough room and moves on to the next larger one until a bin is compatible. Two bitmaps
per bin hold its sources and its clusters of duplicates, so that a sequence never holds
two copies of a text and at most a few documents of one source.

Documents are dealt at random into groups of bounded size, each packed in its own task,
so a hot source or cluster is spread over all groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.block_naming import lower_ascii
from tillroll.llm.shingle_join import similar_groups
from tillroll.llm.storage import stored, table, with_row_key


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """(bin, offset in the bin) of each item, placed in the order given.

    A source or cluster of None or NaN conflicts with nothing. Each source owns
    ``per_source`` bits; only clusters with more than one item need a bit.
    """
    source_bits = {name: k * per_source for k, name in enumerate(dict.fromkeys(s for s in sources if not pd.isna(s)))}
    counts = pd.Series(clusters, dtype=object).value_counts()
    cluster_bits = {name: 1 << k for k, name in enumerate(counts.index[counts > 1])}
    all_of_source = (1 << per_source) - 1
    free: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    bins, offsets = [], []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        at, bit = source_bits.get(source), cluster_bits.get(cluster, 0)
        place = bisect_left(free, (size, -1))
        while place < len(free):
            chosen = free[place][1]
            if not held_clusters[chosen] & bit and (at is None or held_sources[chosen] >> at & all_of_source != all_of_source):
                break
            place += 1
        if place < len(free):
            room, chosen = free.pop(place)
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        bins.append(chosen)
        offsets.append(capacity - room)
        held_clusters[chosen] |= bit
        if at is not None:
            taken = held_sources[chosen] >> at & all_of_source
            held_sources[chosen] |= (taken + 1) << at
        insort(free, (room - size, chosen))
    return bins, offsets


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4, per_group: int = 20_000, id_col: str = "doc_id",
         clusters: DataFrame | None = None) -> DataFrame:
    """Spans of documents by training sequence, of ``capacity`` words each.

    ``docs`` has ``id_col``, ``text`` and ``source``. A text is cut into pieces of
    ``capacity`` words; whole pieces fill a sequence alone and the rest is packed. A text
    without words takes no room but still has a row. Columns: ``id_col``, ``first_word``,
    ``n_words``, ``sequence`` and ``offset``, the place of the piece in its sequence.

    Equal texts form a cluster. ``clusters`` (``id_col``, ``cluster``) may name wider ones,
    such as groups of near copies; documents that are not in it keep the cluster of their text.
    """
    text = lower_ascii(F.col("text"))
    count = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(count, F.lit(0)).alias("words"), "source",
                        F.when(F.length(text) > 0, F.xxhash64(text)).alias("cluster"))
    if clusters is not None:
        wider = clusters.select(F.col(id_col).alias("id"), F.xxhash64("cluster").alias("wider"))
        sized = sized.join(wider, "id", "left").withColumn("cluster", F.coalesce("wider", "cluster")).drop("wider")
    sized = stored(sized, "text-sizes")
    groups = max(1, -(-sized.count() // per_group))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.assign(rest=frame["words"].where(frame["words"] == 0, (frame["words"] - 1) % capacity + 1))
        frame = frame.sort_values(["rest", "id"], ascending=[False, True])
        bins, offsets = best_fit(frame["rest"].tolist(), frame["source"].tolist(), frame["cluster"].tolist(), capacity, per_source)
        packed = pd.DataFrame({"id": frame["id"], "first_word": frame["words"] - frame["rest"], "n_words": frame["rest"],
                               "sequence": bins, "offset": offsets})
        whole = frame.loc[frame.index.repeat((frame["words"] - frame["rest"]) // capacity), ["id"]]
        alone = pd.DataFrame({"id": whole["id"], "first_word": whole.groupby(level=0).cumcount() * capacity, "n_words": capacity,
                              "sequence": range(len(set(bins)), len(set(bins)) + len(whole)), "offset": 0})
        return pd.concat([packed, alone]).assign(sequence=lambda rows: rows["sequence"] + (int(frame["group"].iloc[0]) << 32))

    kind = docs.schema[id_col].dataType.simpleString()
    return sized.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).groupBy("group").applyInPandas(
        place, f"id {kind}, first_word int, n_words int, sequence long, offset int").withColumnRenamed("id", id_col)


def pack_rows(rows: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """``pack`` for documents with a ``row_key``, whose ``doc_id`` may be repeated or null."""
    return pack(rows, id_col="row_key", clusters=clusters).join(rows.select("row_key", "doc_id"), "row_key").select(
        "doc_id", "first_word", "n_words", "sequence", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words, with near copies in different ones."""
    rows = with_row_key(table(spark, folder, "documents"))
    groups = similar_groups(rows, id_col="row_key").filter("n_shingles > 0")
    return pack_rows(rows, groups.select("row_key", F.col("component_id").alias("cluster")))
