"""Running balances that never go below zero, computed in parallel.

A stock balance follows b_k = max(0, b_(k-1) + c_k) from an opening b_0 >= 0. With
the running sum S_k = b_0 + c_1 + ... + c_k this has the closed form

    b_k = S_k - min(0, min_(j<=k) S_j)

(Lindley's recursion), so it needs only a running sum and a running minimum, both of
which are prefix scans that split into chunks. The caller cuts the events of a key into
chunks by their own values, such as the day, so one hot key is spread over many tasks
and a repeated read cuts them the same way. Each chunk computes local prefixes, a small per-chunk summary carries each chunk's offset and minimum to the
chunks after it, and a join adds them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BALANCE = "decimal(38,3)"


def floored_balances(events: DataFrame, openings: DataFrame, key: str, order: list[str], change: str,
                     chunk: Column) -> DataFrame:
    """Balance after every event, per ``key``, in ``order``, floored at zero.

    ``events`` has ``key``, the ``order`` columns (a total order within a key) and a
    signed ``change``. ``chunk`` is computed from an event, is never null and never falls
    as the order advances. ``openings`` has ``key`` and ``opening`` (>= 0); keys without an
    opening start at 0. Returns the events with ``balance`` added.
    """
    cut = events.withColumn("_chunk", chunk)
    local = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = cut.withColumn("_p", F.sum(change).over(local)).withColumn("_pm", F.min("_p").over(local))

    summary = scanned.groupBy(key, "_chunk").agg(F.sum(change).alias("_t"), F.min("_p").alias("_l"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        summary.withColumn("_c_prev", F.coalesce(F.sum("_t").over(before), F.lit(0)))
        .withColumn("_m_prev", F.min(F.col("_c_prev") + F.col("_l")).over(before))
        .select(key, "_chunk", "_c_prev", "_m_prev")
    )
    opening = F.coalesce(F.col("opening"), F.lit(0))
    run_min = F.least(F.coalesce(F.col("_m_prev"), F.col("_c_prev") + F.col("_pm")), F.col("_c_prev") + F.col("_pm"))
    total = opening + F.col("_c_prev") + F.col("_p")
    balance = total - F.least(F.lit(0), opening + run_min)
    return (
        scanned.join(offsets, [key, "_chunk"])
        .join(openings.select(key, "opening"), key, "left")
        .withColumn("balance", balance.cast(BALANCE))
        .drop("_chunk", "_p", "_pm", "_c_prev", "_m_prev", "opening")
    )


def day_of(time: str) -> Column:
    """Chunks of one day; events without a time come first and share the earliest day."""
    return F.coalesce(F.to_date(time), F.lit("0001-01-01").cast("date"))


def final_balances(balances: DataFrame, openings: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Per key: the balance after its last event (or the opening) and the number of events."""
    last = balances.groupBy(key).agg(
        F.max_by("balance", F.struct(*order)).alias("_last"), F.count(F.lit(1)).alias("changes"))
    return (
        openings.select(key, "opening")
        .join(last, key, "full")
        .select(
            key,
            F.coalesce(F.col("_last"), F.col("opening"), F.lit(0)).cast(BALANCE).alias("quantity"),
            F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
        )
    )
