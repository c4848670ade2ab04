"""Which booked invoices were received, and which received ones are booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import bookings as B
from tillroll.operators import invoices as Inv
from tillroll.plans.chat import READINGS, chat_replies
from tillroll.plans.invoices import clean
from tillroll.sources.tables import read_table, spread


def received_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned invoices of the last reading of every document and of every photo of all chats, approved or not."""
    replies = read_table(spark, root, "extractor_replies").where("requested = 'invoice' AND doc_id IS NOT NULL")
    read = spread(replies.groupBy("doc_id").agg(
        F.max_by(F.struct(*replies.columns), F.struct("attempt", "reply_id")).alias("r")).select("r.*"))
    for chat in READINGS:
        read = read.unionByName(chat_replies(spark, root, chat))
    return clean(Inv.normalize_invoices(Inv.invoice_objects(Inv.parse_extractions(read))))


def reconcile_bookings(spark: SparkSession, root: str) -> DataFrame:
    return B.reconcile_bookings(read_table(spark, root, "booked_invoices"), received_invoices(spark, root))
