"""Stock jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import payables as P
from tillroll.operators import stock as St
from tillroll.operators.sales_feed import sale_items
from tillroll.plans.sales import load_sales
from tillroll.session import store_root
from tillroll.sources.tables import read_table, save_tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    return St.normalize_units(_t(spark, root, "delivery_lines")).select("line_id", "unit")


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    return St.stock_status(_t(spark, root, "stock_items"))


def stock_kpis(spark: SparkSession, root: str) -> DataFrame:
    return St.stock_kpis(_t(spark, root, "stock_items"))


def set_reorder_thresholds(spark: SparkSession, root: str) -> DataFrame:
    items = _t(spark, root, "stock_items")
    changes = items.where(F.col("item_id") % 3 == 0).select(
        "item_id", (((F.col("item_id") % 7) - 2) * 1000).alias("threshold"))
    return St.set_reorder_thresholds(items, changes).select(
        "item_id", "name", "quantity", "reorder_threshold", "updated_at")


def adjust_stock(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes the new item balances and the manual movements to ``store``; returns the balances."""
    balances, moves = St.adjust_stock(_t(spark, root, "stock_items"), _t(spark, root, "stock_adjustments"))
    return save_tables(store or store_root(spark, "stock-adjustments"), item_balances=balances, stock_movements=moves)["item_balances"]


def movement_log(spark: SparkSession, root: str) -> DataFrame:
    items = _t(spark, root, "stock_items")
    moves = St.accepted_adjustments(items, _t(spark, root, "stock_adjustments"))
    return St.movement_log(moves, items)


def receive_stock(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes the items after receiving and one movement per line to ``store``; returns the items."""
    received, moves = St.receive_stock(_t(spark, root, "stock_items"), _t(spark, root, "delivery_lines"))
    return save_tables(store or store_root(spark, "stock-receipts"), stock_items=received,
                       stock_movements=moves)["stock_items"].drop("_key")


def sale_stock_deduction(spark: SparkSession, root: str) -> DataFrame:
    return St.sale_stock_deduction(_t(spark, root, "stock_items"), load_sales(spark, root).items)


def _ledger_balances(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Write the movement log, with the balance after each change, and then what it leaves of each item."""
    sold = sale_items(load_sales(spark, root).winners, "timestamp")
    items, lines = _t(spark, root, "stock_items"), _t(spark, root, "delivery_lines")
    log = St.stock_ledger(items, lines, _t(spark, root, "supplier_deliveries"), sold, _t(spark, root, "stock_adjustments"))
    log = save_tables(store, stock_movements=log)["stock_movements"]
    return save_tables(store, item_balances=St.ledger_balances(items, lines, log))["item_balances"]


def stock_ledger(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes the movement log and the final balances to ``store``; returns the balances."""
    return _ledger_balances(spark, root, store or store_root(spark, "stock-ledger")).drop("_key")


def reorder_sheet(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Status, last supplier and last price of every item, from the stock ledger written to ``store``."""
    balances = _ledger_balances(spark, root, store or store_root(spark, "stock-ledger"))
    return St.reorder_sheet(balances, _t(spark, root, "stock_items"), _t(spark, root, "delivery_lines"), _t(spark, root, "supplier_deliveries"))


def reverse_deliveries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Undo every tenth delivery: its stock, its lines and the delivery itself.

    Writes the remaining items, movements, deliveries and lines, and the removed items
    and movements, to ``store``; returns the remaining items.
    """
    target = store or store_root(spark, "stock-reversals")
    deliveries, lines = _t(spark, root, "supplier_deliveries"), _t(spark, root, "delivery_lines")
    received, moves = St.receive_stock(_t(spark, root, "stock_items"), lines)
    before = save_tables(f"{target}/before", stock_items=received, stock_movements=moves)
    ids = deliveries.where(F.col("delivery_id") % 10 == 0).select("delivery_id")
    remaining, removed, kept, dropped = St.reverse_deliveries(before["stock_items"], before["stock_movements"], ids)
    deliveries, lines = P.delete_deliveries(deliveries, lines, ids)
    return save_tables(target, stock_items=remaining, removed_items=removed, stock_movements=kept, removed_movements=dropped,
                       supplier_deliveries=deliveries, delivery_lines=lines)["stock_items"].select("name", "quantity")


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.
STOCK_STATUS_SQL = """
SELECT item_id, name, quantity, reorder_threshold,
       CASE WHEN quantity = 0 THEN 'out'
            WHEN quantity <= reorder_threshold AND reorder_threshold > 0 THEN 'low'
            ELSE 'ok' END AS status
FROM stock_items
"""

STOCK_KPIS_SQL = """
SELECT count(*) AS items,
       count(*) FILTER (WHERE quantity <= reorder_threshold) AS low,
       count(*) FILTER (WHERE quantity = 0) AS out
FROM stock_items
"""

REORDER_THRESHOLDS_SQL = """
SELECT item_id, name, quantity,
       CASE WHEN item_id % 3 = 0 AND ((item_id % 7) - 2) * 1000 >= 0
            THEN CAST(((item_id % 7) - 2) * 1000 AS DECIMAL(18,3)) ELSE reorder_threshold END AS reorder_threshold,
       updated_at
FROM stock_items
"""

MOVEMENT_LOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY a.created_at DESC, a.adj_id DESC) AS INTEGER) AS position,
       a.adj_id, s.name, a.movement_type, a.quantity, a.created_at
FROM stock_adjustments a JOIN stock_items s USING (item_id)
WHERE a.quantity > 0 AND a.movement_type IN ('in', 'out')
ORDER BY a.created_at DESC, a.adj_id DESC
LIMIT 100
"""

# The floored balance replayed one change at a time with a recursive CTE, an
# independent method from the closed form the job uses.
ADJUSTED_STOCK_SQL = """
WITH RECURSIVE accepted AS (
    SELECT a.item_id, a.movement_type, a.quantity,
           row_number() OVER (PARTITION BY a.item_id ORDER BY a.created_at, a.adj_id) AS rn
    FROM stock_adjustments a JOIN stock_items s USING (item_id)
    WHERE a.quantity > 0 AND a.movement_type IN ('in', 'out')
), run(item_id, rn, bal) AS (
    SELECT item_id, 0, CAST(quantity AS DECIMAL(38,3)) FROM stock_items
    UNION ALL
    SELECT r.item_id, r.rn + 1,
           CAST(CASE WHEN a.movement_type = 'in' THEN r.bal + a.quantity
                     ELSE greatest(r.bal - a.quantity, 0) END AS DECIMAL(38,3))
    FROM run r JOIN accepted a ON a.item_id = r.item_id AND a.rn = r.rn + 1
)
SELECT item_id, arg_max(bal, rn) AS quantity, CAST(max(rn) AS BIGINT) AS changes
FROM run GROUP BY item_id
"""
