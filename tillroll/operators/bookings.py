"""Reconciling invoices booked through another channel with those received as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_lower_key
from tillroll.operators.documents import alias_key
from tillroll.operators.ranking import with_positions
from tillroll.session import store_root
from tillroll.sources.tables import save_tables

BOOKING = ["booking_id"]
INVOICE = ["reply_id", "invoice_index"]


def _keyed(df: DataFrame, ids: list[str], is_return, date_column: str, amount: str) -> DataFrame:
    return df.select(
        *ids, is_return.alias("is_return"), F.coalesce(alias_key(F.col("supplier_name")), F.lit("")).alias("supplier"),
        F.col(date_column).alias("day"), F.col("amount").alias("cents"), F.col("amount").alias(amount),
        F.coalesce(strip_lower_key(F.col("invoice_number")), F.lit("")).alias("number"))


def _numbered(df: DataFrame, key: list[str], ids: list[str]) -> DataFrame:
    """Adds ``rank``, the place among the rows of ``key`` in the order of ``ids``; a key may span many tasks."""
    placed = with_positions(df, *key, *ids, name="place")
    firsts = placed.groupBy(*key).agg(F.min("place").alias("first"))
    return placed.join(firsts, key).withColumn("rank", F.col("place") - F.col("first")).drop("place", "first")


def _pairs(booked: DataFrame, received: DataFrame, key: list[str], status: str) -> DataFrame:
    """Bookings and invoices of equal ``key``, the first with the first, the second with the second and so on."""
    ours = _numbered(booked.select(*BOOKING, *key, "booked"), key, BOOKING)
    theirs = _numbered(received.select(*INVOICE, *key, "received"), key, INVOICE)
    pairs = ours.join(theirs, [*key, "rank"]).select(
        *BOOKING, *INVOICE, F.lit(status).alias("status"), (F.col("received") - F.col("booked")).cast("decimal(18,2)").alias("amount_gap"))
    return save_tables(store_root(booked.sparkSession, "paired-invoices"), pairs=pairs)["pairs"]


def reconcile_bookings(bookings: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per pair of a booking and a received invoice, and one for each that has no counterpart.

    ``matched`` pairs agree in kind, supplier, date and amount. Of the rest, those with the same
    supplier and invoice number are pairs that ``differs``. ``not_received`` bookings and
    ``not_booked`` invoices are left over. ``amount_gap`` is the received less the booked amount.
    Dates and amounts must not be null; a supplier or number may be, which counts as blank.
    """
    tables = save_tables(
        store_root(bookings.sparkSession, "reconciled"),
        booked=_keyed(bookings, BOOKING, F.col("kind") == "return", "invoice_date", "booked"),
        received=_keyed(invoices, INVOICE, F.col("is_return"), "invoice_date", "received"))
    booked, received = tables["booked"], tables["received"]

    matched = _pairs(booked, received, ["is_return", "supplier", "day", "cents"], "matched")
    booked, received = booked.join(matched, BOOKING, "left_anti"), received.join(matched, INVOICE, "left_anti")
    differs = _pairs(booked.where("number != ''"), received.where("number != ''"), ["supplier", "number"], "differs")
    alone = booked.join(differs, BOOKING, "left_anti").select(*BOOKING, F.lit("not_received").alias("status")).unionByName(
        received.join(differs, INVOICE, "left_anti").select(*INVOICE, F.lit("not_booked").alias("status")), allowMissingColumns=True)
    return matched.unionByName(differs).unionByName(alone, allowMissingColumns=True)
