"""Reorder sheet, price changes, credits, cost of goods, item pairs and upload totals, on rows made up for the tests."""

import json
import random
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tillroll.operators import finance as Fin
from tillroll.operators import payables as P
from tillroll.operators import sales_reports as R
from tillroll.operators import stock as St
from tillroll.plans.invoices import upload_batch_totals
from tillroll.sources.tables import SCHEMAS

DAY = datetime(2026, 3, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def delivery(number, supplier, amount="1.00", day=0, paid=False):
    at = DAY + timedelta(days=day)
    return (number, supplier, at.date(), Decimal(amount), None, paid, at)


def line(number, of, item, price, unit="kg", quantity="1"):
    return (number, of, item, Decimal(quantity), unit, price and Decimal(price), None)


def test_price_changes(spark):
    deliveries = table(spark, "supplier_deliveries", [delivery(1, "Leaf"), delivery(2, " LEAF\t", day=1), delivery(3, "Root", day=2), delivery(4, "leaf", day=3)])
    lines = table(spark, "delivery_lines", [
        line(1, 1, "Tea", "2.00"), line(2, 1, "Tea", "2.00"), line(3, 2, " tea ", "3.00", "kilo", "-1"), line(4, 3, "Tea", "9.00"),
        line(5, 4, "Tea", None), line(6, 4, "Tea", "0.00"), line(7, 4, "Tea", "1.00"), line(8, 4, "Tea", "5.00", "box"), line(9, 7, "Tea", "8.00"), line(10, 4, " ", "8.00")])
    found = {row["line_id"]: (row["previous_price"], row["unit_price"], row["change_pct"]) for row in P.purchase_price_changes(deliveries, lines).collect()}
    assert found == {3: (2, 3, 50.0), 6: (3, 0, -100.0), 7: (0, 1, None)}


def test_credits_pay_the_oldest_deliveries_first(spark):
    rng = random.Random(6)
    deliveries = [delivery(n, rng.choice(["Leaf", " leaf. ", "Root"]), f"{rng.randrange(-1, 9)}.50", rng.randrange(120), rng.random() < 0.2) for n in range(80)]
    returns = [(1, "LEAF", DAY.date(), Decimal("70.25"), None, None, DAY), (2, "leaf", DAY.date(), Decimal("-9"), None, None, DAY)]
    advances = [(1, "Leaf.", Decimal("10.00"), None, DAY.date()), (2, "Root", Decimal("9999"), None, DAY.date())]
    left, expected = {"leaf": Decimal("80.25"), "root": Decimal("9999")}, {}
    for number, name, _, amount, _, paid, _ in sorted(deliveries, key=lambda d: (d[2], d[0])):
        if not paid and amount > 0:
            key = name.strip().lower().rstrip(".")
            expected[number] = min(amount, left[key])
            left[key] -= expected[number]
    found = P.allocate_credits(table(spark, "supplier_deliveries", deliveries), table(spark, "supplier_returns", returns), table(spark, "capital_advances", advances))
    rows = found.collect()
    assert {row["delivery_id"]: row["credited"] for row in rows} == expected
    assert all(row["credited"] + row["open_amount"] == row["amount"] for row in rows)


def test_reorder_sheet(spark):
    items = table(spark, "stock_items", [(1, "Tea", "kg", Decimal(9), Decimal(5), DAY), (2, "Salt", "kg", Decimal(0), Decimal(5), DAY)])
    balances = spark.createDataFrame([("tea", "Tea", Decimal(5), 1), ("salt", "Salt", Decimal(0), 0), ("cups", "Cups", Decimal(3), 1)],
                                     "_key string, name string, quantity decimal(38,3), changes bigint")
    deliveries = table(spark, "supplier_deliveries", [delivery(1, "Leaf ", day=2), delivery(2, "Root", day=1)])
    lines = table(spark, "delivery_lines", [line(1, 1, "tea", "2.00"), line(2, 1, "TEA", None), line(3, 2, "Tea", "7.00"), line(4, 2, "cups", "1.00"),
                                            line(5, 1, "cups", "4.00", quantity="0"), line(6, 9, "salt", "1.00")])
    found = {row["name"]: tuple(row)[2:] for row in St.reorder_sheet(balances, items, lines, deliveries).collect()}
    assert found == {"Tea": (5, "low", "Leaf ", date(2026, 3, 3), None), "Salt": (5, "out", None, None, None), "Cups": (0, "ok", "Root", date(2026, 3, 2), 1)}


def test_cost_of_goods(spark):
    revenue = spark.createDataFrame([(date(2026, 3, 1), Decimal(100))], "month date, revenue decimal(28,2)")
    deliveries = table(spark, "supplier_deliveries", [delivery(1, "Leaf", "40.00"), delivery(2, "Leaf", "5.00", 31, True)])
    returns = table(spark, "supplier_returns", [(1, "Leaf", DAY.date(), Decimal(4), None, None, DAY), (2, "Leaf", date(2026, 1, 9), Decimal(1), None, None, DAY)])
    found = {row["month"].month: (row["assumed_cogs"], row["actual_cogs"], row["gap"], row["actual_pct"]) for row in Fin.cost_of_goods_check(revenue, deliveries, returns).collect()}
    assert found == {1: (0, -1, -1, None), 3: (30, 36, 6, 36.0), 4: (0, 5, 5, None)}


def test_items_sold_together(spark):
    baskets = [["Tea", " tea ", "Cake"], ["cake", "TEA", None], ["Tea", " "], [], ["Pie"]]
    sales = spark.createDataFrame([([(name,) for name in names],) for names in baskets], "items array<struct<item_name:string>>")
    assert [tuple(row) for row in R.items_sold_together(sales).collect()] == [("cake", "tea", 2, 2, 3, pytest.approx(2 * 5 / 6))]


def test_upload_totals(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    invoice = lambda total, back=False: {"supplier_name": "Leaf", "invoice_date": "2026-06-20", "total": total, "_is_return": back, "items": []}
    replies = [(1, [invoice(10), invoice(10)]), (2, invoice(10, True)), (3, {"_not_invoice": True}), (4, None), (5, invoice(10)), (6, invoice(7)), (7, invoice(99))]
    folders = {5: "inbox/0002", 6: "inbox/0002", 7: "elsewhere"}
    tables = {
        "document_files": [(n, folders.get(n, "inbox/0001"), f"{n}.jpg", DAY, 1, None, b"x") for n in range(1, 9)],
        "extractor_replies": [(n, n, None, None, "invoice", 2, DAY, "Error code: 529" if reply is None else json.dumps(reply)) for n, reply in replies]
        + [(20, 6, None, None, "invoice", 1, DAY, json.dumps(invoice(1000)))],
        "supplier_deliveries": [], "supplier_returns": [], "booked_invoices": [(1, "delivery", "leaf", date(2026, 6, 20), Decimal(7), None)],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{root}/{name}.parquet")
    found = {row["folder"]: tuple(row)[1:] for row in upload_batch_totals(spark, root).collect()}
    assert found == {"inbox/0001": (4, 3, 1, 1, 1, 20), "inbox/0002": (2, 2, 1, 0, 0, 10)}
