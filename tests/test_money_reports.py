"""Expense, profit and supplier reports on a few made-up bookings."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tillroll.operators import finance as Fin
from tillroll.operators import payables as P

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def revenue(spark):
    return spark.createDataFrame([(JAN, Decimal(1000)), (FEB, Decimal(0)), (MAR, Decimal(2000))], "month date, revenue decimal(28,2)")


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame([("Bo", "Chef", Decimal(350), None, True), ("Al", "Chef", Decimal(350), None, True), ("Cy", "Bar", Decimal(900), None, False)],
                                 "name string, role string, monthly_salary decimal(18,2), start_date date, active boolean")


@pytest.fixture(scope="module")
def expenses(spark):
    return spark.createDataFrame(
        [("Rent", JAN, "Rent", Decimal(200)), ("Power", JAN, "Energy", Decimal(150)), ("Gas", JAN, "Energy", Decimal(50)),
         ("Rent", FEB, "Rent", Decimal(200)), ("Rent", date(2026, 4, 1), "Rent", Decimal(200))],
        "description string, month date, category string, amount decimal(18,2)")


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [(1, "Acme", date(2026, 1, 31), 100, True), (2, "Acme", date(2026, 3, 1), 60, False), (3, "Acme", date(2026, 3, 31), 40, False),
            (4, "a.me", date(2026, 3, 15), 100, False), (5, "Zed", date(2026, 4, 1), 5, True)]
    return spark.createDataFrame([(i, s, d, Decimal(a), None, p, datetime(2026, 1, i)) for i, s, d, a, p in rows],
                                 "delivery_id bigint, supplier_name string, delivery_date date, amount decimal(18,2), "
                                 "description string, paid boolean, created_at timestamp_ntz")


@pytest.fixture(scope="module")
def returns(spark):
    return spark.createDataFrame([(7, "Acme", date(2025, 5, 5), Decimal(10)), (8, "Zed", date(2026, 4, 2), Decimal(25))],
                                 "return_id bigint, supplier_name string, return_date date, amount decimal(18,2)")


@pytest.fixture(scope="module")
def advances(spark):
    return spark.createDataFrame([(9, " ACME", Decimal(30), None, date(2026, 2, 2))],
                                 "advance_id bigint, supplier_name string, amount decimal(18,2), note string, advance_date date")


@pytest.fixture(scope="module")
def balances(deliveries, returns, advances):
    return P.supplier_balances(deliveries, returns, advances)


def rows(df):
    return {tuple(row) for row in df.collect()}


def test_ratios_skip_months_without_revenue_and_warn_above_the_limit(revenue, staff, expenses):
    assert {(row["month"], row["payroll_pct"], row["warn"]) for row in Fin.payroll_ratio(revenue, staff).collect()} == {
        (JAN, 70.0, True), (MAR, 35.0, False)}
    assert {(row["month"], row["expense_pct"], row["warn"]) for row in Fin.expense_ratio(revenue, expenses).collect()} == {(JAN, 40.0, True)}


def test_expense_figures_name_the_first_of_equal_categories(expenses):
    assert rows(Fin.expenses_by_category(expenses.filter("month = '2026-01-01'"))) == {(JAN, "Rent", Decimal(200), 1), (JAN, "Energy", Decimal(200), 2)}
    assert rows(Fin.expense_kpis(expenses.filter("month < '2026-03-01'"))) == {
        (JAN, Decimal(400), "Energy", Decimal(200), 2), (FEB, Decimal(200), "Rent", Decimal(200), 1)}


def test_profit_needs_both_sales_and_expenses(revenue, staff, expenses):
    assert rows(Fin.reportable_months(revenue, expenses)) == {(JAN,), (FEB,)}
    pnl = Fin.monthly_pnl(revenue, staff, expenses)
    assert rows(pnl.select("month", "net", "net_margin_pct")) == {(JAN, Decimal(-400), -40.0), (FEB, Decimal(-900), 0.0)}
    assert rows(Fin.cumulative_pnl(pnl)) == {(JAN, Decimal(-400), Decimal(-400)), (FEB, Decimal(-900), Decimal(-1300))}


def test_statement_lists_categories_by_amount_then_name(revenue, staff, expenses):
    pnl = Fin.monthly_pnl(revenue, staff, expenses)
    lines = Fin.pnl_statement(pnl, expenses, "2026-01-01").orderBy("position").collect()
    assert [(row["line"], int(row["amount"])) for row in lines] == [
        ("Sales", 1000), ("Cost of Goods", -300), ("Gross Profit", 700), ("Payroll", -700), ("Energy", -200), ("Rent", -200),
        ("Total Operating Expenses", -1100), ("Net Profit", -400)]
    assert Fin.pnl_statement(pnl, expenses).filter("line = 'Sales'").first()["amount"] == 0


def test_listing_orders_staff_and_expenses(staff, expenses):
    listed = Fin.list_records(staff, expenses).orderBy("listing", "position").collect()
    assert [(row["listing"], row["position"], row["label"], row["month"]) for row in listed] == [
        ("expenses", 1, "Rent", date(2026, 4, 1)), ("expenses", 2, "Rent", FEB), ("expenses", 3, "Rent", JAN), ("expenses", 4, "Power", JAN),
        ("expenses", 5, "Gas", JAN), ("staff", 1, "Al", None), ("staff", 2, "Bo", None)]


def test_overview_takes_the_latest_month(spark, staff, deliveries):
    months = spark.createDataFrame([(JAN, Decimal(5), 1, 5.0, None), (MAR, Decimal(9), 2, 4.5, 80.0)],
                                   "month date, revenue decimal(28,2), sales bigint, avg_check double, revenue_change_pct double")
    assert rows(Fin.overview(months, staff, deliveries)) == {(MAR, Decimal(9), 2, 4.5, 80.0, Decimal(700), Decimal(200))}
    assert Fin.overview(months, staff, deliveries.filter("paid")).first()["unpaid"] == 0


def test_payables_figures_count_one_month(balances, deliveries):
    assert rows(P.payables_kpis(balances, deliveries, "2026-03-15")) == {(Decimal(165), Decimal(200), 2)}


def test_search_is_literal_unless_asked_otherwise(balances):
    found = lambda *args: {row["supplier_name"] for row in P.search_suppliers(balances, *args).collect()}
    assert found(" A.ME ") == {"a.me"}
    assert found(r"a\.me$", True) == {"a.me"}
    assert found("ac|z", True) == {"Acme", "Zed"}
    assert found(None) == found(" ") == {"Acme", "a.me", "Zed"}


def test_largest_debts_show_their_oldest_part(balances, deliveries):
    aging = P.supplier_aging(P.age_deliveries(deliveries, "2026-04-20"))
    assert rows(P.top_outstanding(balances, aging)) == {(1, "a.me", Decimal(100), "31-60"), (2, "Acme", Decimal(90), "31-60")}
    assert rows(P.top_outstanding(balances, aging, 1)) == {(1, "a.me", Decimal(100), "31-60")}


def test_statement_of_a_supplier_has_all_time_totals(deliveries, returns, advances, balances):
    listed = P.supplier_statement(deliveries, returns, advances, balances, "Acme", "2026-03-01")
    assert {(row["kind"], row["position"], row["id"], row["amount"]) for row in listed.collect()} == {
        ("delivery", 0, None, 200), ("delivery", 1, 3, 40), ("delivery", 2, 2, 60),
        ("return", 0, None, 10), ("return", 1, 7, 10), ("advance", 0, None, 30), ("advance", 1, 9, 30)}


def test_matrix_fills_months_without_deliveries(deliveries):
    grid = {(row["supplier_name"], row["month"]): int(row["amount"]) for row in P.supplier_month_matrix(deliveries).collect()}
    april = date(2026, 4, 1)
    assert grid == {
        ("Acme", JAN): 100, ("Acme", MAR): 100, ("Acme", april): 0, ("a.me", JAN): 0, ("a.me", MAR): 100, ("a.me", april): 0,
        ("Zed", JAN): 0, ("Zed", MAR): 0, ("Zed", april): 5, ("Acme", None): 200, ("a.me", None): 100, ("Zed", None): 5,
        (None, JAN): 100, (None, MAR): 200, (None, april): 5, (None, None): 305}
