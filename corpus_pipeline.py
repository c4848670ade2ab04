"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the documents that the stage before it kept and drops those that its
operator finds unfit; the last one packs what is left. Stages find the documents to drop,
which are few, and remove them by a key that each row has of its own, so texts are not
shuffled to filter them, and rows that repeat an id or have none are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.block_naming import exact_groups
from tillroll.llm.decontamination import find_passages
from tillroll.llm.language import fit_languages, identify
from tillroll.llm.packing import pack_rows
from tillroll.llm.sampling import sample_of_each_label
from tillroll.llm.shingle_join import similar_groups
from tillroll.llm.storage import stored, table, with_row_key


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(stored(dropped.select("row_key").distinct(), "dropped"), "row_key", "left_anti").drop("row_key")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: those without text or without a letter, also if no row names its language."""
    rows = with_row_key(docs)
    sample = sample_of_each_label(rows, rows.selectExpr("row_key", "lang AS label"), 8000, "row_key")
    return _without(rows, identify(rows, *fit_languages(sample), "row_key").filter("NOT has_letter"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    rows = with_row_key(docs)
    return _without(rows, exact_groups(rows, "row_key").filter("NOT kept"))


def drop_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group linked by 80 % similarity of five-word shingles."""
    rows = with_row_key(docs)
    return _without(rows, similar_groups(rows, id_col="row_key").filter("row_key != component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    rows = with_row_key(docs)
    return _without(rows, find_passages(rows, table(spark, folder, "benchmark"), id_col="row_key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return pack_rows(with_row_key(docs))


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_equal_texts),
    ("near_dedup", drop_similar_texts),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a table folder, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
