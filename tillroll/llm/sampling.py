"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

GROUP_ROWS = 1000  # Spark cuts ranked groups before it shuffles them if up to so many rows of each are asked for


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """``text``, ``label`` and ``draw`` (0 to 1) of at most ``rows`` labelled documents, drawn by a hash of the id.

    ``labels`` has ``id_col`` and ``label``; rows with a null in either are left out.
    """
    return _with_texts(docs, labels.select(id_col, "label").dropna().orderBy(F.xxhash64(id_col), id_col).limit(rows), id_col)


def sample_of_each_label(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Like ``labelled_sample``, with at most ``rows`` documents of every label, so that rare labels are in it too.

    A label is dealt by a hash of the id into groups that each give the same number of rows.
    """
    groups = -(-rows // GROUP_ROWS)
    group = Window.partitionBy("label", F.pmod(F.xxhash64(F.lit("group"), F.col(id_col)), F.lit(groups)))
    ranked = labels.select(id_col, "label").dropna().withColumn("rank", F.row_number().over(group.orderBy(F.xxhash64(id_col), id_col)))
    return _with_texts(docs, ranked.filter(F.col("rank") <= rows // groups).drop("rank"), id_col)


def _with_texts(docs: DataFrame, chosen: DataFrame, id_col: str) -> DataFrame:
    draw = F.pmod(F.xxhash64(F.lit("draw"), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    # a bounded number of narrow rows, so they fit in every task
    return stored(docs.select(id_col, "text").join(F.broadcast(chosen), id_col).select(
        id_col, "text", "label", draw.alias("draw")), "labelled-sample")
