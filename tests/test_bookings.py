"""Booked against received invoices, on invented rows and on the landed tables."""

import random
from datetime import date
from decimal import Decimal

from tillroll.operators.bookings import reconcile_bookings
from tillroll.plans import bookings
from tillroll.sources.tables import read_table

BOOKED = "booking_id long, kind string, supplier_name string, invoice_date date, amount decimal(18,2), invoice_number string"
RECEIVED = "reply_id long, invoice_index int, is_return boolean, supplier_name string, invoice_date date, amount decimal(18,2), invoice_number string"


def plainly(booked, received):
    """Pairs found one booking at a time."""
    name = lambda text: (text or "").strip().lower().rstrip(".")
    number = lambda text: (text or "").strip().lower()
    rows, booked, received = [], sorted(booked, key=lambda b: b[0]), sorted(received, key=lambda r: r[:2])
    same = lambda b, r: (b[1] == "return", name(b[2]), b[3], b[4]) == (r[2], name(r[3]), r[4], r[5])
    near = lambda b, r: number(b[5]) != "" and (name(b[2]), number(b[5])) == (name(r[3]), number(r[6]))
    for status, equal in (("matched", same), ("differs", near)):
        for b in list(booked):
            r = next((r for r in received if equal(b, r)), None)
            if r:
                rows.append((b[0], r[0], r[1], status, r[5] - b[4]))
                booked.remove(b)
                received.remove(r)
    return {*rows, *((b[0], None, None, "not_received", None) for b in booked), *((None, *r[:2], "not_booked", None) for r in received)}


def test_pairs_equal_a_plain_search(spark):
    draw = random.Random(5)
    facts = lambda: (draw.choice(["Oak Farm", " oak farm.", "", None, "Mill"]), date(2026, 5, draw.choice([1, 2])),
                     Decimal(draw.choice(["5.00", "7.50"])), draw.choice([None, " ", "A1", "a1 ", "B2"]))
    booked = [(n, draw.choice(["delivery", "return"]), *facts()) for n in range(60)]
    received = [(n // 2, n % 2, draw.random() < 0.4, *facts()) for n in range(70)]
    for ours, theirs in ((booked, received), (booked, []), ([], received)):
        found = reconcile_bookings(spark.createDataFrame(ours, BOOKED), spark.createDataFrame(theirs, RECEIVED)).collect()
        assert len(found) == len({tuple(row) for row in found})
        assert {tuple(row) for row in found} == plainly(ours, theirs)


def test_every_landed_invoice_is_in_one_row(spark, small):
    found = bookings.reconcile_bookings(spark, small).collect()
    booked = [row.booking_id for row in found if row.booking_id is not None]
    received = [(row.reply_id, row.invoice_index) for row in found if row.reply_id is not None]
    assert len(booked) == len(set(booked)) == read_table(spark, small, "booked_invoices").count()
    assert len(received) == len(set(received)) == bookings.received_invoices(spark, small).count()
    assert {row.status for row in found} >= {"matched"}
