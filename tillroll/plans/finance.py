"""Staff, expense and profit-and-loss jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import finance as Fin
from tillroll.operators import sales_reports as R
from tillroll.plans.sales import monthly_revenue, stored_sales
from tillroll.session import store_root
from tillroll.sources.tables import read_table, save_tables


def employees(spark: SparkSession, root: str) -> DataFrame:
    changes = read_table(spark, root, "staff_changes")
    return Fin.upsert_employees(Fin.empty_like(changes, Fin.EMPLOYEE_COLUMNS), changes)


def expenses(spark: SparkSession, root: str) -> DataFrame:
    changes = read_table(spark, root, "expense_changes")
    start = Fin.empty_like(changes.withColumn("frequency", changes["via"]), Fin.EXPENSE_COLUMNS)
    return Fin.upsert_expenses(start, changes)


def upsert_employees(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes the new version of the table to ``store`` and returns it."""
    return save_tables(store or store_root(spark, "employees"), employees=employees(spark, root))["employees"]


def upsert_expenses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes the new version of the table to ``store`` and returns it."""
    return save_tables(store or store_root(spark, "expenses"), expenses=expenses(spark, root))["expenses"]


def payroll_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Fin.payroll_kpis(employees(spark, root))


def payroll_by_role(spark: SparkSession, root: str) -> DataFrame:
    return Fin.payroll_by_role(employees(spark, root))


def payroll_ratio(spark: SparkSession, root: str) -> DataFrame:
    return Fin.payroll_ratio(monthly_revenue(spark, root), employees(spark, root))


def expense_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Fin.expense_kpis(expenses(spark, root))


def expenses_by_category(spark: SparkSession, root: str) -> DataFrame:
    return Fin.expenses_by_category(expenses(spark, root))


def expense_ratio(spark: SparkSession, root: str) -> DataFrame:
    return Fin.expense_ratio(monthly_revenue(spark, root), expenses(spark, root))


def list_records(spark: SparkSession, root: str) -> DataFrame:
    return Fin.list_records(employees(spark, root), expenses(spark, root))


def reportable_months(spark: SparkSession, root: str) -> DataFrame:
    return Fin.reportable_months(monthly_revenue(spark, root), expenses(spark, root))


def monthly_pnl(spark: SparkSession, root: str, cogs_rate=0.30) -> DataFrame:
    return Fin.monthly_pnl(monthly_revenue(spark, root), employees(spark, root), expenses(spark, root), cogs_rate)


def cost_of_goods_check(spark: SparkSession, root: str, cogs_rate=0.30) -> DataFrame:
    return Fin.cost_of_goods_check(monthly_revenue(spark, root), read_table(spark, root, "supplier_deliveries"),
                                   read_table(spark, root, "supplier_returns"), cogs_rate)


def cumulative_pnl(spark: SparkSession, root: str) -> DataFrame:
    return Fin.cumulative_pnl(monthly_pnl(spark, root))


def capital_runway(spark: SparkSession, root: str, capital=200000) -> DataFrame:
    return Fin.capital_runway(cumulative_pnl(spark, root), capital)


def break_even(spark: SparkSession, root: str, cogs_rate=0.30) -> DataFrame:
    return Fin.break_even(monthly_revenue(spark, root), monthly_pnl(spark, root, cogs_rate), None, cogs_rate)


def pnl_statement(spark: SparkSession, root: str) -> DataFrame:
    return Fin.pnl_statement(monthly_pnl(spark, root), expenses(spark, root))


def pnl_health(spark: SparkSession, root: str) -> DataFrame:
    return Fin.pnl_health(monthly_pnl(spark, root))


def overview(spark: SparkSession, root: str) -> DataFrame:
    mom = R.month_over_month(stored_sales(spark, root))
    return Fin.overview(mom, employees(spark, root), read_table(spark, root, "supplier_deliveries"))


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests.
LATEST_EMPLOYEES_SQL = """
SELECT name, role, monthly_salary, start_date, active
FROM staff_changes
QUALIFY row_number() OVER (PARTITION BY name ORDER BY change_seq DESC) = 1
"""

PAYROLL_BY_ROLE_SQL = f"""
SELECT role, CAST(sum(monthly_salary) AS DECIMAL(28,2)) AS monthly_total, count(*) AS headcount
FROM ({LATEST_EMPLOYEES_SQL}) WHERE active GROUP BY role
"""

PAYROLL_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(monthly_salary), 0) AS DECIMAL(28,2)) AS monthly_total, count(*) AS headcount,
       CAST(sum(monthly_salary) AS DOUBLE) / nullif(count(*), 0) AS mean_salary,
       CAST(coalesce(sum(monthly_salary), 0) * 12 AS DECIMAL(28,2)) AS annual_total
FROM ({LATEST_EMPLOYEES_SQL}) WHERE active
"""
