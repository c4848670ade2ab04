"""File naming against a plain loop, and invoice cleaning on replies made up for the test."""

import json
import os
import random
import tempfile
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import documents as D
from tillroll.operators import invoices as Inv
from tillroll.plans.invoices import bulk_invoice_intake
from tillroll.plans.stock import reverse_deliveries


def named_in_order(files):
    taken, result = set(), {}
    for doc_id, route, folder, name in sorted(files):
        stem, dot, ext = name.rpartition(".")
        stem, ext = (stem, dot + ext) if dot else (name, "")
        free, n = name, 0
        while (route, folder, free) in taken:
            n += 1
            free = f"{stem}_{n}{ext}"
        taken.add((route, folder, free))
        result[doc_id] = free
    return result


def test_names_equal_a_plain_loop(spark):
    rng = random.Random(5)
    names = ["a.jpg", "a_1.jpg", "a_2.jpg", "a_1_1.jpg", "a_01.jpg", "b", "b_1", "_1.jpg", ".jpg", "A.jpg", "a.b_1.png"]
    files = [(i, *rng.choice([("supplier", "X"), ("unknown", None), ("return", "X")]), rng.choice(names)) for i in range(400)]
    df = spark.createDataFrame(files, "doc_id bigint, route string, folder string, file_name string")
    got = {r["doc_id"]: r["final_name"] for r in D.unique_names(df).collect()}
    assert got == named_in_order(files)


def test_many_numbered_files_of_one_folder(spark):
    files = spark.range(100_000).selectExpr(
        "id AS doc_id", "'supplier' AS route", "'X' AS folder", "format_string('IMG_%04d.jpg', id % 99990) AS file_name")
    named = D.unique_names(files)
    assert named.agg(F.count_distinct("final_name")).first()[0] == 100_000


def test_amount_spellings(spark):
    cases = {"EUR 11.00": "11.00", "11,50 EUR": "11.50", "1.250,00": "1250.00", "1,250.00": "1250.00", "1.250.000": "1250000.00",
             "-3,5": "-3.50", "1,250": "1250.00", "2.675": "2.68", "EUR": None, "": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r["t"]: r["a"] for r in df.select("t", Inv.clean_amount(F.col("t")).alias("a")).collect()}
    assert got == {t: a and Decimal(a) for t, a in cases.items()}


def cleaned(spark, *invoices):
    replies = spark.createDataFrame(
        [(i, None, i, 1, "invoice", json.dumps(v), datetime(2026, 6, 1)) for i, v in enumerate(invoices)],
        "reply_id bigint, msg_seq bigint, doc_id bigint, attempt int, requested string, reply string, created_at timestamp_ntz")
    return Inv.clean_invoice_fields(Inv.normalize_invoices(Inv.invoice_objects(Inv.parse_extractions(replies))))


def test_lines_without_value_are_dropped(spark):
    free = {"description": "Crate", "quantity": 4, "unit_price": 0, "subtotal": 0}
    sold = {"description": " Rice ", "quantity": "2kg", "subtotal": "EUR 5.00"}
    unread = {"description": "Salt", "quantity": None, "subtotal": 3}
    out = cleaned(spark, {"items": [free, sold, unread], "total": "EUR 8.00"}, {"items": [free], "_is_return": True, "total": -1},
                  {"items": [free, sold], "_is_return": True}, {"total": 1})
    assert [(r["amount"], r["clean_lines"]) for r in out.orderBy("reply_id").collect()] == [
        (Decimal("8.00"), 2), (Decimal("1.00"), 1), (Decimal("0.00"), 1), (Decimal("1.00"), 0)]
    rice = Inv.invoice_lines(out).filter("reply_id = 0 AND line_index = 1").first()
    assert (rice["description"], rice["quantity"], rice["unit"], rice["unit_price"]) == ("Rice", Decimal("2.000"), "kg", Decimal("2.50"))


def test_only_error_messages_are_overloaded(spark):
    cases = {"Error code: 529": "overloaded", " Error code: 400 Overloaded": "overloaded", "Error code: 400": "error", None: "error",
             "": "error", '{"invoice_number": "INV-5291"}': "invoice", "overloaded": "error"}
    df = spark.createDataFrame([(r, "invoice") for r in cases], "reply string, requested string")
    assert {r["reply"]: r["outcome"] for r in Inv.parse_extractions(df).collect()} == cases


def test_reversal_writes_what_remains_and_what_goes(spark, small, scratch):
    store = tempfile.mkdtemp(dir=scratch) + "/reversed"
    items = reverse_deliveries(spark, small, store)
    table = lambda name: spark.read.parquet(f"{store}/{name}")
    before = spark.read.parquet(f"{store}/before/stock_items")
    assert items.count() + table("removed_items").count() == before.count()
    assert table("supplier_deliveries").filter("delivery_id % 10 = 0").count() == 0
    signed = "CASE WHEN movement_type = 'in' THEN quantity ELSE -quantity END"
    moved = table("stock_movements").groupBy("_key").agg(F.sum(F.expr(signed)).alias("moved"))
    opening = spark.read.parquet(f"{small}/stock_items.parquet").selectExpr("lower(name) AS _key", "quantity AS opening")
    wrong = table("stock_items").join(moved, "_key", "left").join(opening, "_key", "left").filter(
        "quantity != coalesce(opening, 0) + coalesce(moved, 0)")
    assert wrong.count() == 0


def test_each_reply_is_parsed_once(spark):
    texts = ['{"total": 1}', '[{"total": 2}, {"total": 3}]', "[]", "```json\n{\"total\": 4}\n```", '{"_not_invoice": true}', "Error code: 529", "no JSON", "", None]
    df = spark.createDataFrame([(n, n, "invoice", text) for n, text in enumerate(texts)], "reply_id int, msg_seq int, requested string, reply string")
    parsed = Inv.parse_extractions(df)
    assert [tuple(row) for row in parsed.orderBy("reply_id").select("outcome", "invoices").collect()] == [
        ("invoice", 1), ("invoice", 2), ("invoice", 0), ("invoice", 1), ("not_invoice", 0), ("overloaded", 0), ("error", 0), ("error", 0), ("error", 0)]
    read = Inv.normalize_invoices(Inv.invoice_objects(parsed))
    assert sorted((row["reply_id"], row["invoice_index"], row["total_text"]) for row in read.collect()) == [(0, 0, "1"), (1, 0, "2"), (1, 1, "3"), (3, 0, "4")]
    assert read._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "").count("parsejson") == 1
