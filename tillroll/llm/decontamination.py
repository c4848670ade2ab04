"""Passages of a benchmark inside documents, in DataFrame operations only.

A document is compared with an item in windows of the item's own length. Only windows
around a word shingle of the benchmark can reach the threshold, so only those are built,
aligned on that shingle. Windows and items get SimHash fingerprints of 21 blocks of
three bits. Two fingerprints that differ in up to 20 bits agree in at least one block,
so joining on each block finds every such pair, and the pairs found are then compared
exactly on their weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.block_naming import lower_ascii
from tillroll.llm.storage import stored, table

SHINGLE = 5
BLOCKS = 21
RADIUS = BLOCKS - 1
LANES = 1 | 1 << BLOCKS | 1 << 2 * BLOCKS
BROADCAST_ROWS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words, split at white space, A-Z in lower case."""
    blank = " \t\n\v\f\r"
    return F.transform(F.split(F.btrim(lower_ascii(text), F.lit(blank)), r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))


def shingle_at(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE)])


def _fingerprinted(df: DataFrame) -> DataFrame:
    """Adds ``shingles`` and ``blocks``, the SimHash of ``words`` in 21 blocks of three bits."""
    df = df.withColumn("shingles", F.transform(
        F.sequence(F.lit(0), F.size("words") - SHINGLE), lambda at: shingle_at(F.col("words"), at)))
    # a sum counts three bit positions at once, in lanes of 21 bits
    lanes = lambda k: lambda total, shingle: total + F.shiftrightunsigned(shingle, k).bitwiseAND(F.lit(LANES))
    sums = F.array(*[F.aggregate("shingles", F.lit(0).cast("long"), lanes(k)) for k in range(BLOCKS)])
    lane = lambda total, k: F.shiftrightunsigned(total, k * BLOCKS).bitwiseAND(F.lit((1 << BLOCKS) - 1))
    bit = lambda total, k: F.when(2 * lane(total, k) > F.size("shingles"), F.lit(1 << k)).otherwise(0)
    return df.withColumn("sums", sums).withColumn(
        "blocks", F.transform("sums", lambda total: bit(total, 0) + bit(total, 1) + bit(total, 2))).drop("sums")


def _counted(shingles: Column) -> Column:
    """The multiset ``shingles`` as a set: a shingle stands for its first occurrence, and each later one is an element of its own."""
    ordered = F.array_sort(shingles)
    earlier = lambda s, at: at + 1 - F.array_position(ordered, s)
    return F.when(F.size(F.array_distinct(shingles)) == F.size(shingles), shingles).otherwise(
        F.transform(ordered, lambda s, at: F.when(earlier(s, at) == 0, s).otherwise(F.xxhash64(s, earlier(s, at)))))


def find_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) that it contains.

    ``similarity`` is the weighted Jaccard similarity of five-word shingles between the item
    and the best window of the document; ``first_word`` and ``n_words`` give that window.
    Texts under five words have no shingle and match nothing. Repeated items count once.
    """
    known = stored(_fingerprinted(items.select("item_id", word_hashes(F.col("text")).alias("words")).distinct().filter(
        F.size("words") >= SHINGLE)).withColumn("length", F.size("words")), "benchmark-items")
    anchors = stored(known.select("length", F.posexplode("shingles").alias("offset", "shingle")).distinct(), "benchmark-shingles")
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    words = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("all")).filter(F.size("all") >= SHINGLE)
    places = words.select("id", "all", F.explode(F.sequence(F.lit(0), F.size("all") - SHINGLE)).alias("at"))
    hits = places.withColumn("shingle", shingle_at(F.col("all"), F.col("at"))).join(anchors, "shingle")
    begin = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.size("all") - F.col("length")))
    windows = hits.select("id", "length", begin.alias("first_word"), "all").select(
        "id", "length", "first_word", F.slice("all", F.col("first_word") + 1, F.col("length")).alias("words")).distinct()
    windows = stored(_fingerprinted(stored(windows, "windows")), "window-fingerprints")

    theirs = known.select("item_id", "length", F.col("shingles").alias("item_shingles"), F.col("blocks").alias("item_blocks"),
                          F.posexplode("blocks").alias("block", "value"))
    ours = windows.select("id", "length", "first_word", "shingles", "blocks", F.posexplode("blocks").alias("block", "value"))
    agree = F.zip_with("blocks", "item_blocks", lambda a, b: a == b)
    distance = F.aggregate(F.zip_with("blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda x, y: x + y)
    near = ours.join(theirs, ["length", "block", "value"]).filter(
        (F.array_position(agree, True) == F.col("block") + 1) & (distance <= RADIUS))
    common = F.size(F.array_intersect(_counted(F.col("shingles")), _counted(F.col("item_shingles"))))
    found = near.withColumn("common", common).withColumn(
        "similarity", F.col("common") / (F.size("shingles") + F.size("item_shingles") - F.col("common")))
    return found.filter(F.col("similarity") >= similarity).groupBy("id", "item_id").agg(F.max(F.struct(
        "similarity", (-F.col("first_word")).alias("before"), F.col("length").alias("n_words"))).alias("best")).select(
        F.col("id").alias(id_col), "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
