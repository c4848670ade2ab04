"""Runs that post into the same tables. The invoices are made up for the tests."""

import json
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from tillroll.operators import invoices as Inv
from tillroll.plans.daily_posting import daily_figures, post_days
from tillroll.plans.invoices import clean
from tillroll.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def shop(spark, scratch):
    """A folder with one stored delivery, one booked return and 5 kg of tea."""
    root = tempfile.mkdtemp(dir=scratch)
    day = datetime(2026, 6, 1)
    rows = {
        "stock_items": [(1, "Tea", "kg", Decimal(5), Decimal(0), day)],
        "supplier_deliveries": [(1, " leaf & co ", day.date(), Decimal("10.00"), None, True, day)],
        "supplier_returns": [],
        "booked_invoices": [(1, "return", "Leaf & Co", day.date(), Decimal("4.00"), None)],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def invoices(spark, first_id, *entries):
    replies = [(first_id + n, None, first_id + n, 1, "invoice", datetime(2026, 6, 2), json.dumps({
        "supplier_name": "Leaf & Co", "invoice_date": "2026-06-01", "total": total, "_is_return": is_return,
        "items": [{"description": item, "quantity": 2, "unit": "kg", "subtotal": total}]})) for n, (item, total, is_return) in enumerate(entries)]
    df = spark.createDataFrame(replies, "reply_id bigint, msg_seq bigint, doc_id bigint, attempt int, requested string, replied_at timestamp_ntz, reply string")
    return clean(Inv.normalize_invoices(Inv.invoice_objects(Inv.parse_extractions(df))))


def test_several_periods_equal_one_load(spark, small, scratch):
    whole = {row["run_date"]: row for row in post_days(spark, small, tempfile.mkdtemp(dir=scratch), "history").collect()}
    store, parts = tempfile.mkdtemp(dir=scratch), {}
    for run, first, last in (("1", None, "2025-09-30"), ("2", "2025-10-01", "2026-05-31"), ("3", "2026-06-01", None)):
        parts |= {row["run_date"]: row for row in post_days(spark, small, store, run, first, last).collect()}
    assert parts == whole and whole


def test_daily_figures(spark):
    rows = [("2026-06-01", False, False, "5.00"), ("2026-06-01", True, False, "2.00"), ("2026-06-01", True, True, "9.00"), ("2026-06-02", False, True, "9.00")]
    df = spark.createDataFrame([(d, r, dup, Decimal(a)) for d, r, dup, a in rows], "run_date string, is_return boolean, duplicate boolean, amount decimal(18,2)")
    assert sorted(tuple(row) for row in daily_figures(df).collect()) == [("2026-06-01", 1, 1, 1, Decimal(3)), ("2026-06-02", 0, 0, 1, Decimal(0))]
