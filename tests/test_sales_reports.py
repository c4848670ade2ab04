"""Sales reports on a few made-up sales, with ties, nulls and an empty month."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tillroll.operators import sales_reports as R

SALES = [
    ("a", datetime(2026, 1, 31, 23, 59), "Noor", "cash", "10.00"),
    ("b", datetime(2026, 3, 1, 0, 0), "Noor", "card", "30.50"),
    ("c", datetime(2026, 3, 1, 12, 5), "Ada", "card", "9.50"),
    ("d", datetime(2026, 3, 5, 12, 59), "Ada", None, "20.00"),
    ("e", datetime(2026, 3, 6, 1, 0), None, "cash", "0.00"),
]
ITEMS = [
    ("a", 0, "Soup", "Starters", 1, "10.00"),
    ("b", 0, "Soup", "Starters", 2, "20.00"),
    ("b", 1, "Tea", "Drinks", 3, "10.00"),
    ("c", 0, "Rice", "Mains", 1, "10.00"),
    ("d", 0, "Bread", None, 4, "50.00"),
    ("e", 0, None, "Drinks", 1, None),
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(*row[:-1], Decimal(row[-1])) for row in SALES]
    return R.with_calendar(spark.createDataFrame(
        rows, "transaction_id string, timestamp timestamp_ntz, server string, payment_method string, total decimal(18,2)"))


@pytest.fixture(scope="module")
def items(spark):
    rows = [(*row[:-1], row[-1] and Decimal(row[-1])) for row in ITEMS]
    return spark.createDataFrame(
        rows, "transaction_id string, item_index int, item_name string, category string, quantity int, subtotal decimal(18,2)")


def rows(df):
    return {tuple(row) for row in df.collect()}


def ids(df):
    return {row["transaction_id"] for row in df.collect()}


def test_filter_keeps_both_end_dates_and_only_known_values(sales):
    assert ids(R.filter_sales(sales, "2026-03-01")) == {"b", "c"}
    assert ids(R.filter_sales(sales, None, "2026-01-31", "2026-03-01")) == {"a", "b", "c"}
    assert ids(R.filter_sales(sales, servers=["Noor"], methods=["card"])) == {"b"}
    assert ids(R.filter_sales(sales, servers=[])) == set()


def test_items_follow_their_sale(sales, items):
    chosen = R.items_of_sales(items, R.filter_sales(sales, "2026-03-01"))
    assert {(row["transaction_id"], row["item_index"]) for row in chosen.collect()} == {("b", 0), ("b", 1), ("c", 0)}


def test_figures_against_the_month_before(sales):
    march = sales.filter("month = '2026-03-01'")
    row = R.sales_kpis(march, sales, "2026-01-01").first()
    assert tuple(row) == (Decimal("60.00"), 4, 15.0, Decimal("10.00"), 1, 500.0, 3, 50.0)
    nothing_before = R.sales_kpis(march, sales, "2026-02-01").first()
    assert tuple(nothing_before) == (Decimal("60.00"), 4, 15.0, None, 0, None, 4, None)


def test_sums_by_day_hour_method_and_server(sales):
    assert rows(R.revenue_by_day(sales)) == {
        (date(2026, 1, 31), Decimal("10.00"), 1), (date(2026, 3, 1), Decimal("40.00"), 2),
        (date(2026, 3, 5), Decimal("20.00"), 1), (date(2026, 3, 6), Decimal("0.00"), 1)}
    assert rows(R.sales_by_hour(sales)) == {(23, 1), (0, 1), (12, 2), (1, 1)}
    assert rows(R.payment_mix(sales)) == {("cash", 2), ("card", 2)}
    assert rows(R.server_performance(sales)) == {("Noor", Decimal("40.50"), 2, 20.25), ("Ada", Decimal("29.50"), 2, 14.75)}


def test_category_shares_leave_out_items_without_category(items):
    assert rows(R.revenue_by_category(items)) == {
        ("Starters", Decimal("30.00"), 60.0), ("Drinks", Decimal("10.00"), 20.0), ("Mains", Decimal("10.00"), 20.0)}


def test_category_shares_without_revenue(items):
    assert rows(R.revenue_by_category(items.filter("subtotal IS NULL"))) == {("Drinks", Decimal("0.00"), None)}


def test_choices_of_each_month(sales):
    assert {row["month"]: tuple(row)[1:] for row in R.sales_facets(sales).collect()} == {
        date(2026, 1, 1): (date(2026, 1, 31), date(2026, 1, 31), ["Noor"], ["cash"]),
        date(2026, 3, 1): (date(2026, 3, 1), date(2026, 3, 6), ["Ada", "Noor"], ["card", "cash"])}


def test_months_are_compared_across_a_gap(sales):
    first, second = R.month_over_month(sales).orderBy("month").collect()
    assert tuple(first)[4:] == (None, None, None, None)
    assert tuple(second) == (date(2026, 3, 1), Decimal("60.00"), 4, 15.0, date(2026, 1, 1), 500.0, 3, 50.0)


def test_best_sellers_break_ties_by_name(sales, items):
    assert [tuple(row) for row in R.top_items(items, 3).orderBy("rank").collect()] == [
        (1, "Bread", Decimal("50.00"), 4), (2, "Soup", Decimal("30.00"), 3), (3, "Rice", Decimal("10.00"), 1)]
    assert rows(R.top_server(sales)) == {("Ada", 2)}
    assert R.top_server(sales.filter("server IS NULL")).count() == 0
