"""Positions in a global order, without sorting a whole table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import store_root
from tillroll.sources.tables import save_tables


def with_positions(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Adds ``name``: the place of each row in the given order, from 1 and without gaps.

    Rows are dealt into sorted ranges, one to a task, and written with their place in the
    range; the rows before a range, counted from its neighbours, are then added. Rows that
    are equal in ``order`` follow each other in any order.
    """
    place = F.monotonically_increasing_id()  # the range in the upper bits, the place in it in the lower 33
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place)
    written = save_tables(store_root(df.sparkSession, "positions"), ranges=ranged)["ranges"].withColumn(
        "_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = written.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return written.join(F.broadcast(starts), "_range").withColumn(
        name, F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_range", "_place", "_before")


def running_sum(df: DataFrame, value: Column, key: str, order: list[str], chunk: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of ``key`` up to this one, in ``order``.

    ``chunk`` never falls as the order advances. Chunks are summed side by side and their
    totals carried forward, so a key may have more rows than a task can hold.
    """
    cut = df.withColumn("_chunk", chunk).withColumn("_value", value)
    here = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(key, "_chunk").agg(F.sum("_value").alias("_total")).select(
        key, "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return cut.withColumn(name, F.sum("_value").over(here)).join(totals, [key, "_chunk"]).withColumn(
        name, F.col(name) + F.col("_before")).drop("_chunk", "_value", "_before")
