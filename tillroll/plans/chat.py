"""Chat intake jobs over a table folder: messages, batches, corrections, approvals and posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import chat as Ch
from tillroll.operators import invoices as Inv
from tillroll.plans.invoices import AS_OF, clean, stored_invoices
from tillroll.plans.posting import post_run
from tillroll.session import store_root
from tillroll.sources.tables import read_table, save_tables, spread


def messages(spark: SparkSession, root: str, chat: str = "chat") -> DataFrame:
    return Ch.read_messages(read_table(spark, root, f"{chat}_messages"))


def classified(spark: SparkSession, root: str, chat: str = "chat") -> DataFrame:
    return Ch.classify_messages(messages(spark, root, chat))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages(spark, root).select("msg_seq", "sender", "body", "media")


def classify_messages(spark: SparkSession, root: str) -> DataFrame:
    return classified(spark, root).select("msg_seq", "kind", "field", "date_value", "total_value", "text_value")


def batch_submissions(spark: SparkSession, root: str) -> DataFrame:
    return Ch.batch_submissions(classified(spark, root)).select("msg_seq", "sender", "batch_start")


# The chats, each with the table that holds the readings of its photos.
READINGS = {"chat": "extractor_replies", "branch": "branch_replies"}


def chat_replies(spark: SparkSession, root: str, chat: str = "chat") -> DataFrame:
    """The latest invoice reading of each photo of a chat."""
    replies = read_table(spark, root, READINGS[chat]).where(
        F.col("msg_seq").isNotNull() & (F.col("requested") == "invoice"))
    latest = replies.groupBy("msg_seq", "media_index").agg(
        F.max_by(F.struct(*replies.columns), F.struct("attempt", "reply_id")).alias("r"))
    return spread(latest.select("r.*"))


def chat_invoices(spark: SparkSession, root: str, chat: str = "chat") -> DataFrame:
    """Invoices of chat photos; a message with an overloaded reading is discarded whole."""
    discarded = F.max(F.col("outcome") == "overloaded").over(Window.partitionBy("msg_seq"))
    parsed = Inv.parse_extractions(chat_replies(spark, root, chat)).withColumn("_discarded", discarded).where(
        ~F.col("_discarded")).drop("_discarded")
    return Inv.normalize_invoices(Inv.invoice_objects(parsed))


def settled_chat(spark: SparkSession, root: str, chat: str = "chat") -> dict[str, DataFrame]:
    """The classified ``messages`` of a chat, its photo ``batches`` and their ``approvals``.

    Each is worked out once and written, as the steps that follow read them many times.
    """
    folder = store_root(spark, f"{chat}-approvals")
    cl = save_tables(folder, messages=Ch.with_segments(classified(spark, root, chat)))["messages"]
    batches = save_tables(folder, batches=Ch.batch_submissions(cl))["batches"]
    return {"messages": cl, "batches": batches} | save_tables(folder, approvals=Ch.resolve_approvals(cl, batches))


def corrected_invoices(spark: SparkSession, root: str, settled: dict[str, DataFrame], chat: str = "chat") -> DataFrame:
    """Invoices of a ``settled_chat`` with the corrections of their batch applied, fields re-normalised."""
    read = chat_invoices(spark, root, chat).drop("supplier_name").withColumnRenamed("supplier_raw", "supplier_name")
    fixed = Ch.apply_corrections(settled["messages"], settled["batches"], read)
    return fixed.withColumnRenamed("supplier_name", "supplier_raw").withColumn("supplier_name", Inv.normalize_supplier(F.col("supplier_raw")))


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    return corrected_invoices(spark, root, settled_chat(spark, root)).select(
        "reply_id", "invoice_index", "msg_seq", "sender", "batch_start", "supplier_name", "date_text",
        "invoice_number", "total_text")


def resolve_approvals(spark: SparkSession, root: str) -> DataFrame:
    return settled_chat(spark, root)["approvals"].select("sender", "batch_start", "photos", "status", "resolved_at")


def confirmed_invoices(spark: SparkSession, root: str, chat: str = "chat", settled: dict[str, DataFrame] | None = None) -> DataFrame:
    """Cleaned invoices of confirmed batches, with ``run_date``, the day of the confirm."""
    settled = settled or settled_chat(spark, root, chat)
    confirmed = settled["approvals"].where(F.col("status") == "confirmed").select(
        "sender", "batch_start", F.to_date("resolved_at").alias("run_date"))
    return clean(corrected_invoices(spark, root, settled, chat).join(confirmed, ["sender", "batch_start"]))


def posting_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per confirmed batch: invoices saved, skipped as duplicate, failed readings and the total read."""
    settled = settled_chat(spark, root)
    confirmed = settled["approvals"].where(F.col("status") == "confirmed").select("sender", "batch_start")
    invoices = confirmed_invoices(spark, root, settled=settled).drop("inv")
    read = save_tables(store_root(spark, "confirmed-invoices"), invoices=invoices)["invoices"]
    per_inv = Inv.flag_duplicates(read, *stored_invoices(spark, root)).groupBy("sender", "batch_start").agg(
        F.count_if(~F.col("duplicate")).alias("saved"), F.count_if(F.col("duplicate")).alias("skipped"),
        F.count(F.lit(1)).alias("invoices"))
    outcomes = Inv.parse_extractions(chat_replies(spark, root)).join(settled["batches"], "msg_seq").groupBy(
        "sender", "batch_start").agg(F.count_if(F.col("outcome").isin("error", "overloaded")).alias("failed"))
    return confirmed.join(per_inv, ["sender", "batch_start"], "left").join(
        outcomes, ["sender", "batch_start"], "left").select(
        "sender", "batch_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("saved", "skipped", "failed")],
        F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("total"))


def submission_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per photo message: invoices read, failures, non-invoices, grand total and first date flag."""
    parsed = Inv.parse_extractions(chat_replies(spark, root))
    inv = Inv.normalize_invoices(Inv.invoice_objects(parsed))
    flagged = Inv.flag_invoice_dates(inv, AS_OF).withColumn("_amount", Inv.clean_amount(F.col("total_text")))
    per_inv = flagged.groupBy("msg_seq").agg(
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(28,2)").alias("grand_total"),
        F.min_by(F.when(F.col("flag").isin("stale", "future"), F.col("flag")),
                 F.when(F.col("flag").isin("stale", "future"),
                        F.struct("media_index", "invoice_index"))).alias("first_flag"))
    per_msg = parsed.groupBy("msg_seq").agg(
        F.sum(F.when(F.col("outcome") == "invoice", F.col("invoices")).otherwise(0)).cast("bigint").alias("invoices"),
        F.count_if(F.col("outcome") == "error").alias("failures"),
        F.count_if(F.col("outcome") == "not_invoice").alias("non_invoices"),
        F.bool_or(F.col("outcome") == "overloaded").alias("discarded"))
    out = per_msg.join(per_inv, "msg_seq", "left")
    kept = ~F.col("discarded")
    return out.select(
        "msg_seq", "discarded",
        *[F.when(kept, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in ("invoices", "failures", "non_invoices")],
        F.when(kept, F.coalesce("grand_total", F.lit(0).cast("decimal(28,2)"))).alias("grand_total"),
        F.when(kept, F.col("first_flag")).alias("first_flag"))


def chat_invoice_intake(spark: SparkSession, root: str, store: str | None = None, run: str = "chat") -> DataFrame:
    """Confirmed chat invoices posted as a run into ``store`` as deliveries and returns, with delivered lines added to stock.

    Returns one row per posted invoice: kind, supplier, description, date, amount and
    the lines it added to stock (0 for returns).
    """
    saved = post_run(spark, root, store or store_root(spark, "chat-invoices"), run, confirmed_invoices(spark, root), stored_invoices(spark, root))
    deliveries, returns = saved["deliveries"], saved["returns"]
    received = saved["stock_movements"].groupBy("delivery_id.reply_id", "delivery_id.invoice_index").agg(
        F.count(F.lit(1)).alias("stock_lines"))
    posted = deliveries.select(
        F.lit("delivery").alias("kind"), "reply_id", "invoice_index", "supplier_name", "description",
        F.col("delivery_date").alias("entry_date"), "amount").unionByName(returns.select(
            F.lit("return").alias("kind"), "reply_id", "invoice_index", "supplier_name", "description",
            F.col("return_date").alias("entry_date"), "amount"))
    return posted.join(received, ["reply_id", "invoice_index"], "left").withColumn(
        "stock_lines", F.coalesce("stock_lines", F.lit(0)).cast("bigint"))
