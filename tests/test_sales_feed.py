"""Sale validation, normalisation, de-duplication and the cursor, table-driven."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import sales_feed
from tillroll.plans import sales as S
from tillroll.sources.tables import read_table

# made-up sales of a made-up café
ITEM = {"name": "Lentil soup", "category": "Starters", "unit_price": 6.2, "quantity": 3, "subtotal": 18.6}
SALE = {"transaction_id": "CAFE-17", "timestamp": "2025-11-02T13:05:40", "table": 11, "server": "Noor",
        "items": [ITEM], "total": 18.6, "payment_method": "cash"}


def sale(**changes):
    s = dict(SALE)
    for k, v in changes.items():
        if v is KeyError:
            s.pop(k, None)
        else:
            s[k] = v
    return json.dumps(s)


def run(spark, payloads, cursor=None):
    feed = spark.createDataFrame(
        [(i, 0, None, i, p) for i, p in enumerate(payloads)],
        "feed_row bigint, fetch_id bigint, fetched_at timestamp_ntz, position int, payload string")
    parsed = sales_feed.parse_feed(feed)
    validated = sales_feed.validate_sales(sales_feed.cursor_filter(parsed, cursor).where("kept"))
    return validated.orderBy("feed_row").collect()


CASES = [
    ("base", sale(), None),
    ("six decimals", sale(total=0.333333), None),
    ("missing id", sale(transaction_id=KeyError), "missing_id"),
    ("missing timestamp", sale(timestamp=KeyError), "missing_timestamp"),
    ("missing total", sale(total=KeyError), "missing_total"),
    ("missing items", sale(items=KeyError), "missing_items"),
    ("negative total", sale(total=-10), "bad_total"),
    ("total out of range", sale(total=10**17), "bad_total"),
    ("total as text", sale(total="18.60"), "bad_total"),
    ("total boolean", sale(total=True), "bad_total"),
    ("zero total", sale(total=0), None),
    ("bad timestamp", sale(timestamp="not-a-date"), "bad_timestamp"),
    ("empty items", sale(items=[]), "bad_items"),
    ("items as text", sale(items="soup, twice"), "bad_items"),
    ("negative price", sale(items=[dict(ITEM, unit_price=-5)]), "no_valid_item"),
    ("zero quantity", sale(items=[dict(ITEM, quantity=0)]), "no_valid_item"),
    ("negative quantity", sale(items=[dict(ITEM, quantity=-1)]), "no_valid_item"),
    ("two bad items", sale(items=[dict(ITEM, quantity=0), dict(ITEM, unit_price=-1)]), "no_valid_item"),
    ("quantity 2.0", sale(items=[dict(ITEM, quantity=2.0)]), "no_valid_item"),
    ("quantity as text", sale(items=[dict(ITEM, quantity="2")]), "no_valid_item"),
    ("null price", sale(items=[dict(ITEM, unit_price=None)]), "no_valid_item"),
    ("not json", '{"transaction_id": "CAFE-1", "total": NaN}', "not_json"),
    ("repeated key", '{"transaction_id": "a", "transaction_id": "b"}', "not_json"),
    ("cut text", sale()[:40], "not_json"),
    ("array payload", "[1, 2]", "not_json"),
]


@pytest.mark.parametrize("name,payload,reason", CASES, ids=[c[0] for c in CASES])
def test_reasons(spark, name, payload, reason):
    assert run(spark, [payload])[0]["reason"] == reason


def test_normalisation(spark):
    rows = run(spark, [
        sale(total=7.125001, payment_method=" Voucher ", server="\tNoor ", transaction_id=" CAFE-18 "),
        sale(server="", payment_method="", table="7"),
        sale(server=KeyError, payment_method=KeyError, table=KeyError),
        sale(timestamp="2025-11-02T01:15:00+03:00"),
        sale(timestamp="2025-11-02"),
    ])
    first = rows[0]
    assert first["total"] == Decimal("7.13")
    assert first["payment_method"] == "voucher" and first["server"] == "Noor"
    assert first["transaction_id"] == "CAFE-18"
    assert rows[1]["server"] is None and rows[1]["payment_method"] is None and rows[1]["table_number"] is None
    assert rows[2]["server"] is None and rows[2]["reason"] is None
    assert str(rows[3]["timestamp"]) == "2025-11-01 22:15:00"
    assert str(rows[4]["timestamp"]) == "2025-11-02 00:00:00"


def test_item_filtering(spark):
    good, bad = dict(ITEM), dict(ITEM, quantity=0)
    absent_price = {k: v for k, v in ITEM.items() if k != "unit_price"}
    row = run(spark, [sale(items=[good, bad, absent_price, dict(ITEM, quantity=3)])])[0]
    assert [it["item_index"] for it in row["items"]] == [0, 2, 3]
    assert row["items"][1]["unit_price"] is None
    assert row["items"][2]["quantity"] == 3


def test_cursor_keeps_later_and_undated_sales(spark):
    times = ["2025-11-02T13:05:40", "2025-11-02T13:05:41", "2025-11-02T13:05:40.5", "2025-11-02T13:05:40-05:00", "soon", "2025-11-03"]
    payloads = [sale(timestamp=time, transaction_id=f"CAFE-{k}") for k, time in enumerate(times)]
    kept = lambda cursor: [row["feed_row"] for row in run(spark, payloads, cursor)]
    assert kept(None) == [0, 1, 2, 3, 4, 5]
    assert kept("2025-11-02 13:05:40") == [1, 2, 4, 5]  # an offset is dropped, not converted
    assert kept("2025-12-01 00:00:00") == [4]


def test_prices_round_once_and_large_numbers_are_set_aside(spark):
    rows = run(spark, [sale(items=[dict(ITEM, unit_price=2.6749999)]), sale(items=[dict(ITEM, quantity=3_000_000_000)]),
                       sale(items=[dict(ITEM, unit_price=1e30)])])
    assert rows[0]["items"][0]["unit_price"] == Decimal("2.67")
    assert [row["reason"] for row in rows] == [None, "no_valid_item", "no_valid_item"]


def test_first_valid_arrival_wins(spark):
    feed = spark.createDataFrame(
        [(0, 0, None, 0, sale(total=-1)), (1, 0, None, 1, sale(total=1)), (2, 1, None, 0, sale(total=2))],
        "feed_row bigint, fetch_id bigint, fetched_at timestamp_ntz, position int, payload string")
    validated = sales_feed.validate_sales(sales_feed.parse_feed(feed))
    winners = sales_feed.winning_sales(validated)
    assert [(r["feed_row"], r["total"]) for r in winners.collect()] == [(1, Decimal("1.00"))]
    q = {r["feed_row"]: r["reason"] for r in sales_feed.quarantine(validated, winners).collect()}
    assert q == {0: "bad_total", 2: "duplicate"}


def _python_reason(payload: str):
    """A plain-Python restatement of the validation rules, used as a brute-force check."""
    import math
    import re

    def strict(p):
        def hook(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError
            return dict(pairs)
        return json.loads(p, object_pairs_hook=hook, parse_constant=lambda c: (_ for _ in ()).throw(ValueError()))

    try:
        d = strict(payload)
    except Exception:
        return "not_json", None
    if not isinstance(d, dict):
        return "not_json", None
    num = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool) and not (isinstance(x, float) and math.isnan(x))
    if not isinstance(d.get("transaction_id"), str):
        return "missing_id", None
    tid = d["transaction_id"].strip()
    for k, r in (("timestamp", "missing_timestamp"), ("total", "missing_total"), ("items", "missing_items")):
        if k not in d:
            return r, tid
    if not num(d["total"]) or d["total"] < 0:
        return "bad_total", tid
    iso = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
    ts = d["timestamp"]
    if not isinstance(ts, str) or not re.match(iso, ts):
        return "bad_timestamp", tid
    items = d["items"]
    if not isinstance(items, list) or not items:
        return "bad_items", tid

    def ok(it):
        if not isinstance(it, dict):
            return False
        price_ok = "unit_price" not in it or (num(it["unit_price"]) and it["unit_price"] >= 0)
        q = it.get("quantity")
        return price_ok and isinstance(q, int) and not isinstance(q, bool) and q > 0

    if not any(ok(it) for it in items):
        return "no_valid_item", tid
    return None, tid


def test_quarantine_matches_brute_force(spark, small):
    feed = read_table(spark, small, "pos_feed").select("feed_row", "payload").collect()
    expected, winners = {}, {}
    for row in sorted(feed, key=lambda r: r["feed_row"]):
        reason, tid = _python_reason(row["payload"])
        if reason is None:
            if tid in winners:
                reason = "duplicate"
            else:
                winners[tid] = row["feed_row"]
        if reason is not None:
            expected[row["feed_row"]] = reason
    got = {r["feed_row"]: r["reason"] for r in S.sales_quarantine(spark, small).collect()}
    assert got == expected
    assert S.stored_sales(spark, small).count() == len(winners) == len(feed) - len(expected)
