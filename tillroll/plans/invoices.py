"""Invoice intake jobs over a table folder.

All reader replies of the folder are treated as one intake run, processed in
(reply_id, invoice_index) order, against the stored deliveries and returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import invoices as Inv
from tillroll.operators.documents import read_documents
from tillroll.plans.posting import post_run, stock_on_hand
from tillroll.session import store_root
from tillroll.sources.tables import read_table, save_tables, spread

AS_OF = "2026-07-01"


def parsed_replies(spark: SparkSession, root: str) -> DataFrame:
    return Inv.parse_extractions(spread(read_table(spark, root, "extractor_replies")))


def normalized(spark: SparkSession, root: str) -> DataFrame:
    return Inv.normalize_invoices(Inv.invoice_objects(parsed_replies(spark, root)))


def clean(invoices: DataFrame, as_of=AS_OF) -> DataFrame:
    """Clean normalised invoices and repair their dates."""
    return Inv.clean_invoice_fields(invoices).withColumn("invoice_date", Inv.repair_date(F.col("clean_date"), as_of))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean(normalized(spark, root))


def stored_invoices(spark: SparkSession, root: str, booked: bool = False) -> list[DataFrame]:
    """What a new invoice can repeat: stored deliveries and returns, and invoices ``booked`` through another channel."""
    known = [Inv.known_invoices(read_table(spark, root, "supplier_deliveries"), False, "delivery_date"),
             Inv.known_invoices(read_table(spark, root, "supplier_returns"), True, "return_date")]
    if booked:
        known.append(Inv.known_invoices(read_table(spark, root, "booked_invoices"), F.col("kind") == "return", "invoice_date"))
    return known


def flagged(spark: SparkSession, root: str) -> DataFrame:
    """All invoices of the folder, read once, with ``duplicate``."""
    read = save_tables(store_root(spark, "read-invoices"), invoices=cleaned(spark, root).drop("inv"))["invoices"]
    return Inv.flag_duplicates(read, *stored_invoices(spark, root))


def upload_replies(spark: SparkSession, root: str) -> DataFrame:
    """The last invoice reading of each landed image file, with the file's ``folder``."""
    files = read_documents(read_table(spark, root, "document_files")).select("doc_id", "folder")
    replies = read_table(spark, root, "extractor_replies").where("requested = 'invoice' AND doc_id IS NOT NULL")
    last = replies.groupBy("doc_id").agg(F.max_by(F.struct(*replies.drop("doc_id").columns), F.struct("attempt", "reply_id")).alias("r"))
    return spread(last.select("doc_id", "r.*")).join(files, "doc_id")


def parse_extractions(spark: SparkSession, root: str) -> DataFrame:
    return parsed_replies(spark, root).select("reply_id", "outcome", "invoices")


def normalize_invoices(spark: SparkSession, root: str) -> DataFrame:
    return normalized(spark, root).select("reply_id", "invoice_index", "supplier_name", "lines", "total_missing")


def flag_invoice_dates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return Inv.flag_invoice_dates(normalized(spark, root), as_of).select("reply_id", "invoice_index", "flag")


def repair_invoice_dates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return Inv.repair_invoice_dates(normalized(spark, root), as_of).select("reply_id", "invoice_index", "invoice_date")


def clean_invoice_fields(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("reply_id", "invoice_index", "supplier_name", "is_return", "amount",
                                       "clean_date", "invoice_date", "clean_lines")


def flag_duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    return flagged(spark, root).select("reply_id", "invoice_index", "supplier_name", "invoice_date",
                                       "amount", "is_return", "duplicate")


def post_deliveries(spark: SparkSession, root: str, store: str | None = None, run: str = "all") -> DataFrame:
    """Post the deliveries of all readings as one ``run`` into ``store``, which earlier runs may have filled."""
    target = store or store_root(spark, "posted-deliveries")
    return post_run(spark, root, target, run, cleaned(spark, root), stored_invoices(spark, root), ("deliveries",))["deliveries"].drop("lines")


def post_returns(spark: SparkSession, root: str, store: str | None = None, run: str = "all") -> DataFrame:
    """Post the returns of all readings as one ``run`` into ``store``; stock stays as it is."""
    target = store or store_root(spark, "posted-returns")
    return post_run(spark, root, target, run, cleaned(spark, root), stored_invoices(spark, root), ("returns",))["returns"]


def invoice_review(spark: SparkSession, root: str) -> DataFrame:
    return Inv.invoice_review(flagged(spark, root))


def upload_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """What saving each upload folder would add: files, invoices, duplicates, other documents, failures and the total.

    Every folder is reviewed as a batch of its own, against stored and booked invoices; nothing is saved.
    """
    parsed = Inv.parse_extractions(upload_replies(spark, root))
    files = parsed.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("outcome") == "not_invoice").alias("not_invoices"),
        F.count_if(F.col("outcome").isin("error", "overloaded")).alias("failed"))
    read = save_tables(store_root(spark, "uploaded-invoices"), invoices=clean(Inv.normalize_invoices(Inv.invoice_objects(parsed))).drop("inv"))["invoices"]
    checked = Inv.flag_duplicates(read, *stored_invoices(spark, root, booked=True), order=("doc_id", "invoice_index"), within=("folder",))
    totals = Inv.review_totals(checked, ["folder"])
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("invoices", "duplicates")]
    return files.join(totals, "folder", "left").select(
        "folder", "files", *counts, "not_invoices", "failed", F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("total"))


def bulk_invoice_intake(spark: SparkSession, root: str, store: str | None = None, run: str = "uploads") -> DataFrame:
    """Upload flow: post new deliveries and returns with their lines and add delivered lines to stock.

    Returns the stock items after all runs of ``store``.
    """
    target = store or store_root(spark, "uploaded-invoices")
    invoices = Inv.normalize_invoices(Inv.invoice_objects(Inv.parse_extractions(upload_replies(spark, root))))
    post_run(spark, root, target, run, clean(invoices), stored_invoices(spark, root))
    return stock_on_hand(spark, root, target).drop("_key")
