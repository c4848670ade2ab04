"""Sales jobs: each reads a table folder and returns one result DataFrame.

"Stored sales" here are the sales one ingestion run over the whole landed feed
would store, with no cursor: the first valid arrival of each transaction id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import sales_feed, sales_reports as R
from tillroll.session import store_root
from tillroll.sources.tables import read_table, save_tables, spread

DEFAULT_RUN_AT = "2026-07-01 00:00:00"


@dataclass
class SalesData:
    """The feed parsed once, validated, and its winning sales and items."""

    validated: DataFrame
    winners: DataFrame

    @property
    def sales(self) -> DataFrame:
        return R.with_calendar(sales_feed.stored_sales(
            sales_feed.winning_sales(self.validated, with_items=False), DEFAULT_RUN_AT))

    @property
    def items(self) -> DataFrame:
        return sales_feed.sale_items(self.winners)


def load_sales(spark: SparkSession, root: str) -> SalesData:
    parsed = sales_feed.parse_feed(spread(read_table(spark, root, "pos_feed")))
    validated = sales_feed.validate_sales(parsed)
    return SalesData(validated, sales_feed.winning_sales(validated))


def stored_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stored sale headers plus date, hour and month."""
    return load_sales(spark, root).sales


def sales_cursor_filter(spark: SparkSession, root: str, cursor="2026-03-01 00:00:00") -> DataFrame:
    parsed = sales_feed.parse_feed(spread(read_table(spark, root, "pos_feed")))
    return sales_feed.cursor_filter(parsed, cursor).select("feed_row", "kept")


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    data = load_sales(spark, root)
    return sales_feed.quarantine(data.validated, data.winners)


def sale_items_load(spark: SparkSession, root: str) -> DataFrame:
    return load_sales(spark, root).items


def filter_sales(spark: SparkSession, root: str, month="2026-03-01", start="2026-03-05", end="2026-03-20",
                 servers=None, methods=("card", "cash")) -> DataFrame:
    sales = stored_sales(spark, root)
    return R.filter_sales(sales, month, start, end, servers, methods).select(
        "transaction_id", "date", "server", "payment_method", "total")


def items_of_sales(spark: SparkSession, root: str) -> DataFrame:
    """Items of the selected sales; they travel with their sale, so the selection needs no join."""
    selection = R.filter_sales(R.with_calendar(load_sales(spark, root).winners), "2026-03-01", "2026-03-05", "2026-03-20", None, ("card", "cash"))
    return sales_feed.sale_items(selection).select(
        "transaction_id", "item_index", "item_name", "category", "quantity", "subtotal")


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    sales = save_tables(store_root(spark, "stored-sales"), sales=stored_sales(spark, root))["sales"]
    selection = R.filter_sales(sales, "2026-03-01", "2026-03-05", "2026-03-20", None, ("card", "cash"))
    return R.sales_kpis(selection, sales, "2026-02-01")


def revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_day(stored_sales(spark, root))


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_hour(stored_sales(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_category(load_sales(spark, root).items)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_mix(stored_sales(spark, root))


def server_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.server_performance(stored_sales(spark, root))


def sales_facets(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_facets(stored_sales(spark, root))


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return R.month_over_month(stored_sales(spark, root))


def top_items(spark: SparkSession, root: str) -> DataFrame:
    return R.top_items(load_sales(spark, root).items)


def items_sold_together(spark: SparkSession, root: str) -> DataFrame:
    sales = save_tables(store_root(spark, "sale-baskets"), sales=load_sales(spark, root).winners.select("transaction_id", "items"))["sales"]
    return R.items_sold_together(sales)


def top_server(spark: SparkSession, root: str) -> DataFrame:
    return R.top_server(stored_sales(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month of stored sales."""
    return R.monthly_figures(stored_sales(spark, root)).select("month", "revenue")


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F",)]
