"""Mixing sources to target weights, with Sainte-Lague quotas of equal blocks per shard.

Every source has a target in words. Blocks of equal length are given out by highest
quotient: the k-th block of a source has the quotient ``target / (2k - 1)``. All blocks
whose quotient reaches a bound go to the shards up to some point, so the quota of a shard
follows from the bounds at its two ends, and no list of quotients is sorted.

The documents of a source lie behind each other in a seeded order, as a ring of words. Its
blocks are taken from a seeded point of the ring on, so they hold whole documents but for
the first and last, and every document is taken equally often, give or take one time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, table
from tillroll.operators.ranking import with_positions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Adds ``target``: the words that the mix takes of each source, in total those of all.

    ``sources`` has ``source``, one row each, and ``source_size``. In the order of their names,
    null last, sources get the ``weights``, which repeat. A target ends at ``most`` times the
    source's size; what is above is shared by weight among the others, until none is above.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    weighted = with_positions(sources, F.col("source").asc_nulls_last()).withColumn("weight", weight)
    limit = most * F.col("source_size")
    share, full = 0.0, None
    while True:  # each round fills more sources, so the share of a unit of weight grows until it holds
        is_full = limit <= share * F.col("weight")
        count, rest, open_weight = weighted.agg(
            F.count_if(is_full), F.sum("source_size") - F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0.0)),
            F.sum(F.when(~is_full, F.col("weight")))).first()
        if count == full or not open_weight:
            break
        full, share = count, rest / open_weight
    return weighted.select("source", "source_size", "documents", F.least(limit, share * F.col("weight")).cast("double").alias("target"))


def _words_before(docs: DataFrame, per_chunk: int) -> DataFrame:
    """Adds ``at``: the words of the source before the document, in the order of ``drawn``; sums chunks first."""
    chunks = F.ceil(F.col("documents") / per_chunk)
    dealt = docs.withColumn("chunk", F.floor((F.col("drawn") / 2.0**64 + 0.5) * chunks))
    key = ["source", "chunk"]
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*key).agg(F.sum("size").alias("chunk_size")).select(
        F.col("source").alias("of"), F.col("chunk").alias("part"), F.coalesce(F.sum("chunk_size").over(earlier), F.lit(0)).alias("start"))
    within = F.sum("size").over(Window.partitionBy(*key).orderBy("drawn", "size", "id").rowsBetween(Window.unboundedPreceding, 0))
    return dealt.withColumn("within", within - F.col("size")).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("part"))).withColumn("at", F.col("start") + F.col("within"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3, block_words: int = 16, shard_words: int = 10_000_000,
        seed: int = 0, per_chunk: int = 50_000, id_col: str = "doc_id") -> DataFrame:
    """One row per document of ``docs`` (``id_col``, text, source), with the spans that the mix takes of it.

    Columns: ``id_col``, ``size`` in words, ``source_size``, ``target`` of its source, and
    ``spans``, an array of ``shard``, ``first_word`` and ``n_words``. A document that is taken
    more than once has several spans, and no word is taken more than ``most`` times. What is
    taken of a source differs from its target by half a block at most, or by less than a
    block where the target is ``most`` times its size. A null text has no words; a null source is a
    source of its own. The same rows and ``seed`` give the same mix; with repeated ids, rows
    of equal size may change places.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = stored(source_targets(sources, weights, most), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, -(-total // shard_words))
    named = targets.withColumnRenamed("source", "name")
    placed = _words_before(sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "drawn", F.xxhash64(F.lit(seed), "id")), per_chunk)

    blocks, size = F.col("target") / block_words, F.col("source_size")
    most_blocks = F.floor(most * size / block_words)

    def quota(shard: Column) -> Column:
        """Blocks of the source in all shards before ``shard``: those whose quotient reaches half of a block's share."""
        return F.least(F.floor(blocks * shard / shards + 0.5), most_blocks)

    # the ring starts at a seeded point; a document can be cut there, so its first copy may begin before it
    first = F.pmod(F.col("at") - F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), "source"), size), size) - size
    copies = F.transform(F.sequence(F.lit(0), F.lit(most)), lambda c: F.struct(
        (first + c * size).alias("from"), F.greatest(first + c * size, F.lit(0)).alias("begin"),
        F.least(first + c * size + F.col("size"), quota(F.lit(shards)) * block_words).alias("end")))

    def in_shards(copy: Column) -> Column:
        near = lambda at: F.floor(at / block_words / blocks * shards).cast("int")
        cuts = F.sequence(F.greatest(near(copy["begin"]) - 1, F.lit(0)), F.least(near(copy["end"]) + 1, F.lit(shards - 1)))
        spans = F.transform(cuts, lambda shard: F.struct(
            shard.alias("shard"), F.greatest(copy["begin"], quota(shard) * block_words).alias("begin"),
            F.least(copy["end"], quota(shard + 1) * block_words).alias("end")))
        return F.transform(F.filter(spans, lambda s: s["begin"] < s["end"]), lambda s: F.struct(
            s["shard"], (s["begin"] - copy["from"]).alias("first_word"), (s["end"] - s["begin"]).alias("n_words")))

    taken = F.flatten(F.transform(F.filter("copies", lambda c: c["begin"] < c["end"]), in_shards))
    none = F.array().cast("array<struct<shard:int,first_word:bigint,n_words:bigint>>")
    return placed.withColumn("copies", F.when((F.col("size") > 0) & (F.col("target") > 0), copies)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce(taken, none).alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source with weights 5, 2 and 1, and the words taken of each."""
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])
    return mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "spans")
