"""Posting chat and uploaded invoices day by day into one growing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import invoices as Inv
from tillroll.plans.chat import READINGS, confirmed_invoices
from tillroll.plans.invoices import clean, stored_invoices, upload_replies
from tillroll.plans.posting import post_run
from tillroll.session import store_root

ORDER = ("run_date", "reply_id", "invoice_index")


def received_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned invoices with the ``run_date`` on which they are due for posting.

    Those of a chat are due when their batch is confirmed, uploaded ones when the last reading came.
    """
    uploads = upload_replies(spark, root).withColumn("run_date", F.to_date("replied_at"))
    received = clean(Inv.normalize_invoices(Inv.invoice_objects(Inv.parse_extractions(uploads))))
    columns = ["run_date", "reply_id", "invoice_index", "supplier_name", "invoice_number", "is_return", "channel", "invoice_date", "amount",
               "clean_items", "clean_lines"]
    received = received.select(columns)
    for chat in READINGS:
        received = received.unionByName(confirmed_invoices(spark, root, chat).select(columns))
    return received


def post_days(spark: SparkSession, root: str, store: str, run: str, first_day=None, last_day=None) -> DataFrame:
    """Post what is due from ``first_day`` to ``last_day`` (all days by default) as one run; returns figures per day.

    Invoices are taken in the order of their days, so one run over many days, as for a first
    load, posts what a run for each of them would. Runs must be named in the order of their days.
    """
    due = received_invoices(spark, root)
    if first_day is not None:
        due = due.where(F.col("run_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        due = due.where(F.col("run_date") <= F.lit(last_day).cast("date"))
    checked = post_run(spark, root, store, run, due, stored_invoices(spark, root, booked=True), order=ORDER)["checked_invoices"]
    return daily_figures(checked)


def daily_figures(checked: DataFrame) -> DataFrame:
    """Per day: deliveries and returns posted, duplicates left out, and the amount of deliveries less returns."""
    new, is_return = ~F.col("duplicate"), F.col("is_return")
    signed = F.when(new, F.when(is_return, -F.col("amount")).otherwise(F.col("amount")))
    return checked.groupBy("run_date").agg(
        F.count_if(new & ~is_return).alias("deliveries"), F.count_if(new & is_return).alias("returns"),
        F.count_if("duplicate").alias("duplicates"), F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(28,2)").alias("amount"))


def daily_invoice_posting(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the whole history of chat and uploaded invoices into ``store``; one row per day."""
    return post_days(spark, root, store or store_root(spark, "daily-posting"), "history")
