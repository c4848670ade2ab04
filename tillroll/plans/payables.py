"""Supplier payables and table-maintenance jobs over a table folder.

Form entries are replayed from the stored tables themselves (every stored row read
as an entry into an empty table), which exercises the entry checks on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import payables as P
from tillroll.session import store_root
from tillroll.sources.tables import read_table, save_tables

AS_OF = "2026-06-30"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def advances(spark: SparkSession, root: str) -> DataFrame:
    """Prepayments that pass the entry checks."""
    raw = _t(spark, root, "capital_advances")
    return P.add_advances(raw.limit(0), raw)


def balances(spark: SparkSession, root: str) -> DataFrame:
    return P.supplier_balances(_t(spark, root, "supplier_deliveries"), _t(spark, root, "supplier_returns"),
                               advances(spark, root))


def aged(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return P.age_deliveries(_t(spark, root, "supplier_deliveries"), as_of)


def add_deliveries(spark: SparkSession, root: str) -> DataFrame:
    raw = _t(spark, root, "supplier_deliveries")
    return P.add_deliveries(raw.limit(0), raw)


def add_returns(spark: SparkSession, root: str) -> DataFrame:
    raw = _t(spark, root, "supplier_returns")
    return P.add_returns(raw.limit(0), raw)


def add_advances(spark: SparkSession, root: str) -> DataFrame:
    return advances(spark, root)


def set_paid(spark: SparkSession, root: str) -> DataFrame:
    d = _t(spark, root, "supplier_deliveries")
    changes = d.where(F.col("delivery_id") % 5 == 0).select("delivery_id", (~F.col("paid")).alias("paid"))
    return P.set_paid(d, changes).select("delivery_id", "supplier_name", "amount", "paid")


def settle_suppliers(spark: SparkSession, root: str,
                     names=("  harbourline provisions", "GREYFIELD PROVISIONS.")) -> DataFrame:
    out = P.settle_suppliers(_t(spark, root, "supplier_deliveries"), list(names))
    return out.select("delivery_id", "supplier_name", "paid", "changed")


def delete_entries(spark: SparkSession, root: str) -> DataFrame:
    table = advances(spark, root)
    ids = table.where(F.col("advance_id") % 4 == 0).select("advance_id").unionByName(
        spark.range(-3, 0).select(F.col("id").alias("advance_id")))
    return P.delete_by_id(table, ids, "advance_id").select("advance_id", "supplier_name", "amount")


def delete_deliveries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Delete every third delivery; writes the remaining deliveries and lines to ``store``."""
    d = _t(spark, root, "supplier_deliveries")
    ids = d.where(F.col("delivery_id") % 3 == 0).select("delivery_id")
    deliveries, lines = P.delete_deliveries(d, _t(spark, root, "delivery_lines"), ids)
    saved = save_tables(store or store_root(spark, "deliveries"), supplier_deliveries=deliveries, delivery_lines=lines)
    return saved["delivery_lines"].select("line_id", "delivery_id", "description", "quantity")


def supplier_balances(spark: SparkSession, root: str) -> DataFrame:
    return balances(spark, root)


def age_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return aged(spark, root)


def supplier_aging(spark: SparkSession, root: str) -> DataFrame:
    return P.supplier_aging(aged(spark, root))


def payables_kpis(spark: SparkSession, root: str) -> DataFrame:
    return P.payables_kpis(balances(spark, root), _t(spark, root, "supplier_deliveries"), AS_OF)


def search_suppliers(spark: SparkSession, root: str, term="  harbourLINE ") -> DataFrame:
    return P.search_suppliers(balances(spark, root), term).select("supplier_name", "outstanding")


def top_outstanding(spark: SparkSession, root: str) -> DataFrame:
    return P.top_outstanding(balances(spark, root), P.supplier_aging(aged(spark, root)))


def supplier_statement(spark: SparkSession, root: str, supplier="Harbourline Provisions",
                       month="2026-05-01") -> DataFrame:
    return P.supplier_statement(_t(spark, root, "supplier_deliveries"), _t(spark, root, "supplier_returns"),
                                advances(spark, root), balances(spark, root), supplier, month)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return P.delivery_audit(_t(spark, root, "supplier_deliveries"), _t(spark, root, "delivery_lines"))


def audit_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    return P.audit_by_supplier(delivery_audit(spark, root))


def supplier_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    return P.supplier_month_matrix(_t(spark, root, "supplier_deliveries"))


def purchase_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return P.purchase_price_changes(_t(spark, root, "supplier_deliveries"), _t(spark, root, "delivery_lines"))


def allocate_credits(spark: SparkSession, root: str) -> DataFrame:
    return P.allocate_credits(_t(spark, root, "supplier_deliveries"), _t(spark, root, "supplier_returns"), advances(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.
AGED_DELIVERIES_SQL = """
SELECT delivery_id, supplier_name, amount,
       CAST(DATE '2026-06-30' - delivery_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-06-30' - delivery_date <= 30 THEN '0-30'
            WHEN DATE '2026-06-30' - delivery_date <= 60 THEN '31-60'
            WHEN DATE '2026-06-30' - delivery_date <= 90 THEN '61-90'
            ELSE '90+' END AS bucket
FROM supplier_deliveries WHERE NOT paid
"""

SUPPLIER_AGING_SQL = f"""
WITH aged AS ({AGED_DELIVERIES_SQL})
SELECT supplier_name,
       CAST(coalesce(sum(amount) FILTER (WHERE bucket = '0-30'), 0) AS DECIMAL(28,2)) AS d0_30,
       CAST(coalesce(sum(amount) FILTER (WHERE bucket = '31-60'), 0) AS DECIMAL(28,2)) AS d31_60,
       CAST(coalesce(sum(amount) FILTER (WHERE bucket = '61-90'), 0) AS DECIMAL(28,2)) AS d61_90,
       CAST(coalesce(sum(amount) FILTER (WHERE bucket = '90+'), 0) AS DECIMAL(28,2)) AS d90_plus,
       CAST(sum(amount) AS DECIMAL(28,2)) AS unpaid
FROM aged GROUP BY supplier_name
"""

TOGGLED_PAID_SQL = """
SELECT delivery_id, supplier_name, amount, CASE WHEN delivery_id % 5 = 0 THEN NOT paid ELSE paid END AS paid
FROM supplier_deliveries
"""

SETTLED_DELIVERIES_SQL = """
SELECT delivery_id, supplier_name,
       paid OR lower(trim(supplier_name)) IN ('harbourline provisions', 'greyfield provisions.') AS paid,
       NOT paid AND lower(trim(supplier_name)) IN ('harbourline provisions', 'greyfield provisions.') AS changed
FROM supplier_deliveries
"""

REMAINING_LINES_SQL = """
SELECT line_id, delivery_id, description, quantity FROM delivery_lines
WHERE delivery_id NOT IN (SELECT delivery_id FROM supplier_deliveries WHERE delivery_id % 3 = 0)
"""

DELIVERY_AUDIT_SQL = """
WITH top AS (
    SELECT * FROM supplier_deliveries ORDER BY created_at DESC, delivery_id DESC LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY t.created_at DESC, t.delivery_id DESC) AS INTEGER) AS position,
       t.delivery_id, t.supplier_name, t.amount,
       (SELECT count(*) FROM delivery_lines l WHERE l.delivery_id = t.delivery_id) AS lines,
       timezone('Europe/Athens', timezone('UTC', t.created_at)) AS created_local,
       row_number() OVER (ORDER BY t.created_at DESC, t.delivery_id DESC) <= 20 AS recent
FROM top t
"""

AUDIT_BY_SUPPLIER_SQL = f"""
WITH audit AS ({DELIVERY_AUDIT_SQL})
SELECT supplier_name, count(*) AS deliveries, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM audit GROUP BY supplier_name
"""
