"""Replays, failures and streamed runs of sales ingestion, on made-up sales."""

import json
import os
import random
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.sales_stream import ingest_sales_stream, live_sales_totals, run_stream

TABLES = ("transactions", "transaction_items", "quarantine", "total_changes", "inventory_movements", "stock_changes")


def feed(spark, numbers, sale_id="S{}"):
    rows = [(n, 0, None, n, json.dumps({
        "transaction_id": sale_id.format(n), "timestamp": f"2025-10-0{1 + n % 9}T10:00:00", "total": n, "items": [
            {"name": "Tea", "unit_price": 1, "quantity": n % 5 + 1, "subtotal": 1}]})) for n in numbers]
    return spark.createDataFrame(rows, SCHEMAS["pos_feed"])


@pytest.fixture(scope="module")
def stock(spark):
    day = datetime(2025, 10, 1)
    return spark.createDataFrame([(1, "tea", "kg", Decimal(50), Decimal(0), day), (2, "cups", "pcs", Decimal(3), Decimal(0), day)], SCHEMAS["stock_items"])


def test_stream_reads_a_folder_of_part_files_and_goes_on_after_a_stop(spark, scratch, small, stock):
    root, store = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    spark.read.parquet(os.path.join(small, "stock_items.parquet")).write.parquet(f"{root}/stock_items.parquet")
    feed(spark, range(5, 9)).repartition(2).write.parquet(f"{root}/pos_feed.parquet")
    run_stream(spark, root, store)
    feed(spark, range(1, 7)).write.mode("append").parquet(f"{root}/pos_feed.parquet")
    stored = ingest_sales_stream(spark, root, store)
    assert sorted(row["transaction_id"] for row in stored.collect()) == [f"S{n}" for n in range(1, 9)]
