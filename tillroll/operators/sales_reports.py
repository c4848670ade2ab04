"""Sales reports over stored sales and their items.

Stored sales carry ``date``, ``hour`` and ``month`` derived from the UTC timestamp
(see ``with_calendar``). Every report is a partial-then-final aggregate; windows
without a partition key only run over per-month or per-category aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip

REVENUE = "decimal(28,2)"


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add date, hour and first-of-month from the stored timestamp."""
    d = F.to_date("timestamp")
    return sales.withColumns({"date": d, "hour": F.hour("timestamp"), "month": F.trunc(d, "month")})


def _pct_change(cur: Column, prev: Column) -> Column:
    prev_d = prev.cast("double")
    return F.when(prev_d.isNotNull() & (prev_d != 0), (cur.cast("double") - prev_d) / prev_d * 100.0)


def _in_list(c: Column, values) -> Column:
    """Exact membership; ``None`` means any non-null value."""
    if values is None:
        return c.isNotNull()
    return c.isin(list(values)) & c.isNotNull()


def filter_sales(sales: DataFrame, month=None, start=None, end=None, servers=None, methods=None) -> DataFrame:
    """Sales in a month and an inclusive date range whose server and method are listed.

    Null servers and methods never match a list. The predicates are on columns derived
    from the timestamp, so a month-partitioned store prunes to the chosen month.
    """
    cond = F.lit(True)
    if month is not None:
        cond &= F.col("month") == F.lit(month).cast("date")
    if start is not None:
        cond &= F.col("date") >= F.lit(start).cast("date")
    if end is not None:
        cond &= F.col("date") <= F.lit(end).cast("date")
    cond &= _in_list(F.col("server"), servers) & _in_list(F.col("payment_method"), methods)
    return sales.where(cond)


def items_of_sales(items: DataFrame, selection: DataFrame) -> DataFrame:
    """Items whose sale is in the selection (a semi-join on transaction_id)."""
    return items.join(selection.select("transaction_id"), "transaction_id", "left_semi")


def _figures(df: DataFrame, prefix: str = "") -> DataFrame:
    revenue = F.sum("total").cast(REVENUE)
    return df.agg(revenue.alias(f"{prefix}revenue"), F.count(F.lit(1)).alias(f"{prefix}sales"))


def sales_kpis(selection: DataFrame, sales: DataFrame, previous_month) -> DataFrame:
    """Revenue, count and average check of a selection against a whole previous month.

    Both sides are global aggregates of exactly one row, so the join is a broadcast
    of one row.
    """
    cur = _figures(selection)
    prev = _figures(sales.where(F.col("month") == F.lit(previous_month).cast("date")), "prev_")
    avg = F.col("revenue").cast("double") / F.nullif(F.col("sales"), F.lit(0))
    prev_avg = F.col("prev_revenue").cast("double") / F.nullif(F.col("prev_sales"), F.lit(0))
    return cur.crossJoin(F.broadcast(prev)).select(
        "revenue", "sales", avg.alias("avg_check"), "prev_revenue", "prev_sales",
        _pct_change(F.col("revenue"), F.col("prev_revenue")).alias("revenue_change_pct"),
        (F.col("sales") - F.col("prev_sales")).alias("sales_change"),
        _pct_change(avg, prev_avg).alias("avg_change_pct"),
    )


def revenue_by_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy("date").agg(F.sum("total").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("sales"))


def sales_by_hour(sales: DataFrame) -> DataFrame:
    return sales.groupBy("hour").agg(F.count(F.lit(1)).alias("sales"))


def revenue_by_category(items: DataFrame) -> DataFrame:
    """Item revenue per non-null category and its share of all categorised revenue."""
    by_cat = (
        items.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum("subtotal"), F.lit(0)).cast(REVENUE).alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return by_cat.select(
        "category", "revenue",
        (F.col("revenue").cast("double") * 100.0 / F.nullif(total.cast("double"), F.lit(0.0))).alias("share_pct"),
    )


def payment_mix(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method").agg(F.count(F.lit(1)).alias("sales"))
    )


def server_performance(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("server").isNotNull())
        .groupBy("server")
        .agg(F.sum("total").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("sales"))
        .withColumn("avg_check", F.col("revenue").cast("double") / F.col("sales"))
    )


def sales_facets(sales: DataFrame) -> DataFrame:
    """Per month: first and last sale date and the sorted distinct servers and methods."""
    return sales.groupBy("month").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("server")).alias("servers"),
        F.sort_array(F.collect_set("payment_method")).alias("methods"),
    )


def monthly_figures(sales: DataFrame) -> DataFrame:
    return sales.groupBy("month").agg(
        F.sum("total").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("sales")
    ).withColumn("avg_check", F.col("revenue").cast("double") / F.col("sales"))


def month_over_month(sales: DataFrame) -> DataFrame:
    """Each month with sales against the latest earlier month with sales."""
    w = Window.orderBy("month")
    m = monthly_figures(sales)
    prev_rev, prev_sales, prev_avg = (F.lag(c).over(w) for c in ("revenue", "sales", "avg_check"))
    return m.select(
        "month", "revenue", "sales", "avg_check",
        F.lag("month").over(w).alias("prev_month"),
        _pct_change(F.col("revenue"), prev_rev).alias("revenue_change_pct"),
        (F.col("sales") - prev_sales).alias("sales_change"),
        _pct_change(F.col("avg_check"), prev_avg).alias("avg_change_pct"),
    )


def top_items(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` item names with the highest item revenue (ties by name)."""
    ranked = (
        items.where(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(
            F.coalesce(F.sum("subtotal"), F.lit(0)).cast(REVENUE).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
        .orderBy(F.col("revenue").desc(), F.col("item_name").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("item_name").asc()))
    return ranked.select(rank.alias("rank"), "item_name", "revenue", "quantity")


def top_server(sales: DataFrame) -> DataFrame:
    """The server with the most sales (by count), ties by name."""
    return (
        sales.where(F.col("server").isNotNull())
        .groupBy("server").agg(F.count(F.lit(1)).alias("sales"))
        .orderBy(F.col("sales").desc(), F.col("server").asc())
        .limit(1)
    )


def items_sold_together(sales: DataFrame) -> DataFrame:
    """Pairs of menu items on one sale: how often, and how much more often than chance (``lift``).

    ``sales`` has the nested ``items`` of each stored sale. Names are compared stripped and in
    lower case; a sale counts an item once. Pairs are formed inside each sale and counted before
    they are shuffled.
    """
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform("items", lambda it: F.lower(strip(it["item_name"]))), lambda name: name.isNotNull() & (name != ""))))
    held = sales.select(names.alias("names"))
    pairs = held.select(F.explode(F.flatten(F.transform("names", lambda a: F.transform(
        F.filter("names", lambda b: a < b), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))))).alias("pair"))
    each = held.select(F.explode("names").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    side = lambda s: each.select(F.col("item").alias(f"item_{s}"), F.col("n").alias(f"sales_{s}"))
    total = sales.agg(F.count(F.lit(1)).alias("_n"))
    counted = pairs.groupBy("pair.item_a", "pair.item_b").agg(F.count(F.lit(1)).alias("sales"))
    return counted.join(side("a"), "item_a").join(side("b"), "item_b").crossJoin(F.broadcast(total)).select(
        "item_a", "item_b", "sales", "sales_a", "sales_b",
        (F.col("sales").cast("double") * F.col("_n") / (F.col("sales_a").cast("double") * F.col("sales_b"))).alias("lift"))
