"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import store_root

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from files that every executor sees: a lost executor costs
    a re-read, not a recomputation, and values such as generated ids stay as written.
    """
    path = store_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_lean(df: DataFrame, purpose: str) -> DataFrame:
    """``stored`` for steps in which Python reads long texts or sets: they come in batches of a few megabytes."""
    conf = df.sparkSession.conf
    before = conf.get(BATCH_BYTES)
    conf.set(BATCH_BYTES, "8m")
    try:
        return stored(df, purpose)
    finally:
        conf.set(BATCH_BYTES, before)


def with_row_key(df: DataFrame) -> DataFrame:
    """Adds ``row_key``, an integer of its own for every row of ``df``, which is read from Parquet files.

    It is made of the number of the row's file and the row's place in it, so every reading
    gives the same keys, whatever columns it takes and however files are split.
    """
    placed = df.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_at"))
    paths = sorted(row["row_file"] for row in placed.select("row_file").distinct().collect())
    files = df.sparkSession.createDataFrame(list(enumerate(paths)), "row_file_number long, row_file string")
    return placed.join(F.broadcast(files), "row_file").withColumn(
        "row_key", F.shiftleft("row_file_number", 40) + F.col("row_at")).drop("row_file", "row_file_number", "row_at")
