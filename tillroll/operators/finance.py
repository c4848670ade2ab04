"""Staff, expenses and profit and loss.

The employee and expense tables are the result of replaying change logs: the last
change per key wins (``max_by`` on the change order, partially aggregated). The P&L
figures are per-month aggregates; the few windows without a partition key run over
those month rows only.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip, title_case
from tillroll.operators.ranking import with_positions

MONEY_SUM = "decimal(28,2)"
PNL = "decimal(28,4)"
CUMULATIVE = "decimal(38,4)"
EMPLOYEE_COLUMNS = ["name", "role", "monthly_salary", "start_date", "active"]
EXPENSE_COLUMNS = ["description", "month", "category", "amount", "frequency"]


def _upsert(existing: DataFrame, changes: DataFrame, keys: list[str], values: list[str], order: str) -> DataFrame:
    """Replace ``values`` of ``existing`` by the latest change per key; new keys are added."""
    latest = (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(order)).alias("_new"))
        .select(*keys, *[F.col(f"_new.{v}").alias(v) for v in values])
    )
    kept = existing.select(*keys, *values).join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest)


def upsert_employees(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply staff changes keyed by the exact name; the highest change_seq wins."""
    return _upsert(employees, changes, ["name"], EMPLOYEE_COLUMNS[1:], "change_seq")


def empty_like(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).limit(0)


def clean_expense_changes(changes: DataFrame) -> DataFrame:
    """Normalise form entries and drop invalid ones; seed entries pass as they are.

    A form entry needs non-blank category and description and amount > 0; both texts
    are stripped and title-cased and the month snaps to its first day.
    """
    form = F.col("via") == "form"
    cat, desc = strip(F.col("category")), strip(F.col("description"))
    ok = ~form | ((cat != "") & (desc != "") & (F.col("amount") > 0))
    return changes.where(F.coalesce(ok, F.lit(False))).select(
        "change_seq",
        F.when(form, title_case(cat)).otherwise(F.col("category")).alias("category"),
        F.when(form, title_case(desc)).otherwise(F.col("description")).alias("description"),
        "amount",
        F.when(form, F.trunc("month", "month")).otherwise(F.col("month")).alias("month"),
    )


def upsert_expenses(expenses: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply expense entries keyed by (description, month); the highest change_seq wins."""
    cleaned = clean_expense_changes(changes).withColumn("frequency", F.lit("monthly"))
    out = _upsert(expenses, cleaned, ["description", "month"], ["category", "amount", "frequency"], "change_seq")
    return out.select(*EXPENSE_COLUMNS)


def active_staff(employees: DataFrame) -> DataFrame:
    return employees.where(F.col("active"))


def payroll_kpis(employees: DataFrame) -> DataFrame:
    """One row: active monthly total, head count, mean salary and yearly cost."""
    total = F.sum("monthly_salary").cast(MONEY_SUM)
    return active_staff(employees).agg(
        F.coalesce(total, F.lit(0).cast(MONEY_SUM)).alias("monthly_total"),
        F.count(F.lit(1)).alias("headcount"),
    ).select(
        "monthly_total", "headcount",
        (F.col("monthly_total").cast("double") / F.nullif(F.col("headcount"), F.lit(0))).alias("mean_salary"),
        (F.col("monthly_total") * 12).cast(MONEY_SUM).alias("annual_total"),
    )


def payroll_by_role(employees: DataFrame) -> DataFrame:
    return active_staff(employees).groupBy("role").agg(
        F.sum("monthly_salary").cast(MONEY_SUM).alias("monthly_total"), F.count(F.lit(1)).alias("headcount"))


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("month").agg(F.sum("amount").cast(MONEY_SUM).alias("expenses"))


def expenses_by_category(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("month", "category").agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count(F.lit(1)).alias("entries"))


def expense_kpis(expenses: DataFrame) -> DataFrame:
    """Per month: total, biggest category (ties by name) and its amount, distinct categories."""
    by_cat = expenses_by_category(expenses)
    return by_cat.groupBy("month").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total"),
        F.min_by("category", F.struct((-F.col("amount")).alias("a"), F.col("category").alias("c"))).alias("top_category"),
        F.max("amount").alias("top_amount"),
        F.count(F.lit(1)).alias("categories"),
    )


def _one_row(df: DataFrame) -> DataFrame:
    """A global aggregate: exactly one row, broadcast to every task."""
    return F.broadcast(df)


def payroll_ratio(monthly_revenue: DataFrame, employees: DataFrame, limit: float = 35.0) -> DataFrame:
    """Current active payroll as a percentage of each month's revenue (> 0); warns above ``limit``."""
    payroll = payroll_kpis(employees).select(F.col("monthly_total").alias("payroll"))
    pct = F.col("payroll").cast("double") / F.col("revenue").cast("double") * 100.0
    return (
        monthly_revenue.where(F.col("revenue") > 0)
        .crossJoin(_one_row(payroll))
        .select("month", "revenue", "payroll", pct.alias("payroll_pct"))
        .withColumn("warn", F.col("payroll_pct") > limit)
    )


def expense_ratio(monthly_revenue: DataFrame, expenses: DataFrame, limit: float = 30.0) -> DataFrame:
    """A month's expenses as a percentage of its revenue (> 0); warns above ``limit``."""
    pct = F.col("expenses").cast("double") / F.col("revenue").cast("double") * 100.0
    return (
        monthly_revenue.where(F.col("revenue") > 0)
        .join(monthly_expenses(expenses), "month")
        .select("month", "revenue", "expenses", pct.alias("expense_pct"))
        .withColumn("warn", F.col("expense_pct") > limit)
    )


def list_records(employees: DataFrame, expenses: DataFrame) -> DataFrame:
    """Staff by salary and expenses by month then amount, as one listing table."""
    staff = with_positions(active_staff(employees).select("name", "monthly_salary"), F.desc("monthly_salary"), F.asc("name")).select(
        F.lit("staff").alias("listing"), F.col("position").cast("int"), F.col("name").alias("label"),
        F.lit(None).cast("date").alias("month"), F.col("monthly_salary").alias("amount"))
    costs = with_positions(expenses.select("description", "month", "amount"), F.desc("month"), F.desc("amount"), F.asc("description"))
    return staff.unionByName(costs.select(
        F.lit("expenses").alias("listing"), F.col("position").cast("int"), F.col("description").alias("label"), "month", "amount"))


def reportable_months(monthly_revenue: DataFrame, expenses: DataFrame) -> DataFrame:
    """Months with both sales and expenses."""
    return monthly_revenue.select("month").intersect(expenses.select("month"))


def _rate(cogs_rate) -> Column:
    return F.lit(Decimal(str(cogs_rate)))


def monthly_pnl(monthly_revenue: DataFrame, employees: DataFrame, expenses: DataFrame, cogs_rate=0.30) -> DataFrame:
    """Profit and loss per month with sales and expenses, at a flat cost-of-goods rate.

    Payroll is today's active total applied to every month.
    """
    payroll = payroll_kpis(employees).select(F.col("monthly_total").alias("payroll"))
    revenue = F.col("revenue")
    cogs = (revenue * _rate(cogs_rate)).cast(PNL)
    base = (
        monthly_revenue.join(monthly_expenses(expenses), "month")
        .crossJoin(_one_row(payroll))
        .select("month", "revenue", cogs.alias("cogs"), "payroll", "expenses")
    )
    gross = (revenue - F.col("cogs")).cast(PNL)
    opex = (F.col("payroll") + F.col("expenses")).cast(MONEY_SUM)
    with_totals = base.select("*", gross.alias("gross"), opex.alias("opex"))
    net = (F.col("gross") - F.col("opex")).cast(PNL)
    rev_d = revenue.cast("double")

    def margin(c: Column) -> Column:
        return F.when(rev_d == 0, F.lit(0.0)).otherwise(c.cast("double") / rev_d * 100.0)

    return with_totals.select(
        "month", "revenue", "cogs", "gross", "payroll", "expenses", "opex", net.alias("net"),
    ).select("*", margin(F.col("gross")).alias("gross_margin_pct"), margin(F.col("net")).alias("net_margin_pct"))


def cost_of_goods_check(monthly_revenue: DataFrame, deliveries: DataFrame, returns: DataFrame, cogs_rate=0.30) -> DataFrame:
    """Per month: cost of goods at the flat rate beside what was bought from suppliers less what went back.

    A month is listed if it has sales, a delivery or a return; the percentage is null without revenue.
    """
    def monthly(df: DataFrame, date_column: str, name: str) -> DataFrame:
        return df.groupBy(F.trunc(date_column, "month").alias("month")).agg(F.sum("amount").cast(MONEY_SUM).alias(name))

    sums = {"revenue": monthly_revenue.select("month", "revenue"), "purchases": monthly(deliveries, "delivery_date", "purchases"),
            "returned": monthly(returns, "return_date", "returned")}
    months = reduce(lambda a, b: a.join(b, "month", "full"), sums.values())
    known = months.select("month", *[F.coalesce(name, F.lit(0)).cast(MONEY_SUM).alias(name) for name in sums])
    assumed, actual = (F.col("revenue") * _rate(cogs_rate)).cast(PNL), (F.col("purchases") - F.col("returned")).cast(MONEY_SUM)
    return known.select(
        "*", assumed.alias("assumed_cogs"), actual.alias("actual_cogs"), (actual - assumed).cast(PNL).alias("gap"),
        (actual.cast("double") / F.nullif(F.col("revenue").cast("double"), F.lit(0.0)) * 100.0).alias("actual_pct"))


def cumulative_pnl(pnl: DataFrame) -> DataFrame:
    """Running total of net profit in month order."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pnl.select("month", "net", F.sum("net").over(w).cast(CUMULATIVE).alias("cumulative_net"))


def capital_runway(cumulative: DataFrame, capital=200000) -> DataFrame:
    """Capital consumed and left, and a status tier, from the latest cumulative profit."""
    cap = F.lit(Decimal(str(capital)))
    last = cumulative.agg(
        F.max("month").alias("latest_month"),
        F.max_by("cumulative_net", "month").alias("cumulative_net"),
    ).where(F.col("latest_month").isNotNull())
    c = F.col("cumulative_net")
    status = (
        F.when(c >= 0, "profitable")
        .when(c >= -cap * Decimal("0.50"), "expected")
        .when(c >= -cap * Decimal("0.75"), "warning")
        .when(c >= -cap * Decimal("0.90"), "danger")
        .otherwise("critical")
    )
    consumed = F.greatest(-c, F.lit(0)).cast(CUMULATIVE)
    return last.select(
        "latest_month", "cumulative_net", status.alias("status"), consumed.alias("consumed"),
        (consumed.cast("double") / cap.cast("double") * 100.0).alias("consumed_pct"),
        F.greatest(cap + c, F.lit(0)).cast(CUMULATIVE).alias("remaining"),
    )


def break_even(monthly_revenue: DataFrame, pnl: DataFrame, month=None, cogs_rate=0.30) -> DataFrame:
    """Revenue needed to cover a month's operating costs, and which sales months reach it.

    ``month`` defaults to the latest P&L month.
    """
    chosen = pnl.where(F.col("month") == F.lit(month).cast("date")) if month is not None else pnl
    target = chosen.agg(F.max_by("opex", "month").alias("opex")).select(
        (F.col("opex").cast("double") / (1.0 - float(cogs_rate))).alias("break_even"))
    return monthly_revenue.crossJoin(_one_row(target)).select(
        "month", "revenue", "break_even",
        (F.col("revenue").cast("double") >= F.col("break_even")).alias("reaches"),
        (F.col("revenue").cast("double") - F.col("break_even")).alias("gap"),
    )


def _line(group: int, label: str, value: Column, dtype: str) -> Column:
    return F.struct(F.lit(group).alias("grp"), F.lit(label).alias("line"), value.cast(dtype).alias("amount"))


def pnl_statement(pnl: DataFrame, expenses: DataFrame, month=None) -> DataFrame:
    """Ordered, signed P&L lines for one month (default: the latest P&L month)."""
    if month is not None:
        row = pnl.where(F.col("month") == F.lit(month).cast("date"))
    else:
        row = pnl.join(pnl.agg(F.max("month").alias("month")), "month")
    amt = CUMULATIVE
    fixed = row.select(F.inline(F.array(
        _line(1, "Sales", F.col("revenue"), amt),
        _line(2, "Cost of Goods", -F.col("cogs"), amt),
        _line(3, "Gross Profit", F.col("gross"), amt),
        _line(4, "Payroll", -F.col("payroll"), amt),
        _line(6, "Total Operating Expenses", -F.col("opex"), amt),
        _line(7, "Net Profit", F.col("net"), amt),
    )))
    cats = (
        expenses.join(row.select("month"), "month", "left_semi")
        .groupBy("category").agg(F.sum("amount").alias("total"))
        .select(F.lit(5).alias("grp"), F.col("category").alias("line"), (-F.col("total")).cast(amt).alias("amount"),
                F.col("total").alias("_sort"))
    )
    lines = fixed.withColumn("_sort", F.lit(None).cast("decimal(28,2)")).unionByName(cats)
    order = Window.orderBy(F.col("grp"), F.col("_sort").desc(), F.col("line"))
    return lines.select(F.row_number().over(order).alias("position"), "line", "amount")


def pnl_health(pnl: DataFrame) -> DataFrame:
    """Four pass/fail checks per P&L month; exactly 35% payroll or 30% expenses fails."""
    rev = F.col("revenue")
    return pnl.select(
        "month",
        (F.col("gross_margin_pct") > 60).alias("gross_ok"),
        (F.col("payroll") < rev * Decimal("0.35")).alias("payroll_ok"),
        (F.col("expenses") < rev * Decimal("0.30")).alias("expenses_ok"),
        (F.col("net") > 0).alias("net_ok"),
    )


def overview(month_over_month: DataFrame, employees: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Front page: the latest month's sales figures, active payroll and unpaid deliveries."""
    latest = month_over_month.join(month_over_month.agg(F.max("month").alias("month")), "month")
    payroll = payroll_kpis(employees).select(F.col("monthly_total").alias("payroll"))
    unpaid = deliveries.where(~F.col("paid")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("unpaid"))
    return latest.crossJoin(_one_row(payroll)).crossJoin(_one_row(unpaid)).select(
        "month", "revenue", "sales", "avg_check", "revenue_change_pct", "payroll", "unpaid")
