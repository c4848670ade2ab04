"""Exact duplicate texts by deterministic block naming, in DataFrame operations only.

Every normalised text is cut into blocks of a fixed number of characters. Distinct
blocks are sorted and numbered, so equal blocks, and only they, share an integer name.
Adjacent names are then paired and each distinct pair gets a name of its own, again and
again, until one name is left per document. Two documents have the same number of
rounds and the same last name exactly when their texts are equal.

Texts travel once, in the aggregation that collects distinct blocks, where copies
collapse before the shuffle. A block's occurrences are linked to its name through the
block's SHA-256; should two different blocks ever share one, the job stops instead of
merging them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, table


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _numbered(keys: DataFrame, purpose: str) -> DataFrame:
    """Distinct ``keys`` rows with an integer ``name``, numbered in sorted order per partition."""
    return stored(keys.sortWithinPartitions(*keys.columns).withColumn("name", F.monotonically_increasing_id()), purpose)


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 512) -> DataFrame:
    """One row per document: its id, ``text_sha256`` and the identity ``(rounds, name)``.

    Texts are compared after lower-casing A-Z; null counts as empty, and an empty text is
    one empty block. ``id_col`` must be unique. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    # one pass over the text; a substring for each block would start from the first character every time
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}+"), F.lit(0))
    parts = texts.select("id", "text", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(pieces).alias("parts"))
    cut = parts.select("id", F.size("parts").alias("blocks"), "parts",
                       F.when(F.size("parts") > 1, F.sha2("text", 256)).alias("whole_sha256"))
    blocks = cut.select("id", "blocks", "whole_sha256", F.posexplode("parts").alias("at", "block")).withColumn(
        "digest", F.unhex(F.sha2("block", 256)))

    names = _numbered(blocks.groupBy("digest", "block").agg(F.count(F.lit(1))).select("digest"), "block-names")
    if names.groupBy("digest").count().filter("count > 1").head(1):
        raise ValueError("two different blocks share a SHA-256 digest")
    level = stored(
        blocks.select("id", "blocks", "at", "digest", F.coalesce(
            "whole_sha256", F.lower(F.hex("digest"))).alias("text_sha256")).join(names, "digest").drop("digest"),
        "named-blocks")

    done = level.filter("blocks = 1").select("id", "text_sha256", F.lit(0).alias("rounds"), "name")
    most = level.agg(F.max("blocks")).first()[0] or 1
    level = level.filter("blocks > 1")
    rounds = 0
    while most > 1:
        rounds, most = rounds + 1, (most + 1) // 2
        side = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = stored(
            level.groupBy("id", "text_sha256", ((F.col("blocks") + 1) / 2).cast("int").alias("blocks"),
                          F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
                side(0).alias("left"), side(1).alias("right")), "name-pairs")
        level = stored(pairs.join(_numbered(pairs.select("left", "right").distinct(), "pair-names"),
                                  ["left", "right"]).drop("left", "right"), "named-pairs")
        done = done.unionByName(level.filter("blocks = 1").select(
            "id", "text_sha256", F.lit(rounds).alias("rounds"), "name"))
        level = level.filter("blocks > 1")
    return done.withColumnRenamed("id", id_col)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts; the largest id of a group is kept.

    Columns: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    named = name_texts(docs, id_col, text_col)
    groups = stored(named.groupBy("rounds", "name").agg(
        F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    return named.join(groups, ["rounds", "name"]).select(
        id_col, "keep_id", "group_size", (F.col(id_col) == F.col("keep_id")).alias("kept"), "text_sha256")


def find_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_groups(table(spark, folder, "documents"))
