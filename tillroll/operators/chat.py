"""Chat intake: messages, commands, photo batches, corrections and approvals.

A sender's photos form approval batches anchored at the batch's first photo: a
photo joins while it is less than ``window`` after that first photo and no confirm
or cancel came in between. The fold is sequential, but it only ever spans one
*burst*: a confirm or cancel always closes the batch, and a photo arriving
``window`` or more after the previous photo cannot join it. Bursts are found day by
day, with the end of earlier days carried forward, so a sender with very many messages
is spread over tasks; each burst's photos are folded with ``aggregate`` inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip
from tillroll.operators.ranking import running_sum

# Whole-message replies, compared lower-cased, that confirm or cancel a batch.
CONFIRM_WORDS = ["yes", "ναι", "nai", "✅", "y", "confirm", "ok", "okay", "ок"]
CANCEL_WORDS = ["no", "cancel", "όχι", "oxi", "discard", "n"]
CORRECTION_FIELDS = ["date", "total", "supplier", "invoice"]


def read_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_seq with stripped sender and body and the announced media references."""
    n = F.greatest(F.coalesce(F.col("num_media").try_cast("int"), F.lit(0)), F.lit(0))
    return messages.dropDuplicates(["msg_seq"]).select(
        "msg_seq", strip(F.col("sender")).alias("sender"), "received_at",
        strip(F.col("body")).alias("body"),
        F.slice(F.coalesce(F.col("media_urls"), F.array().cast("array<string>")), 1, n).alias("media"),
    )


def parse_day_first(text: Column) -> Column:
    """d/m/Y, d/m/y, d.m.Y or d.m.y; two-digit years 00-68 are 20yy and 69-99 are 19yy."""
    pat = r"^(\d{1,2})([/.])(\d{1,2})\2(\d{2}|\d{4})$"
    d, m, y = (F.regexp_extract(text, pat, i).try_cast("int") for i in (1, 3, 4))
    short = F.length(F.regexp_extract(text, pat, 4)) == 2
    year = F.when(short & (y <= 68), y + 2000).when(short, y + 1900).otherwise(y)
    made = F.try_make_timestamp_ntz(year, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(text.rlike(pat), made)


def classify_messages(messages: DataFrame) -> DataFrame:
    """kind: media, correction (with field and parsed value), confirm, cancel or other."""
    body = F.coalesce(F.col("body"), F.lit(""))
    low = F.lower(body)
    field = F.coalesce(*[F.when(low.startswith(f + " "), F.lit(f)) for f in CORRECTION_FIELDS])
    value = strip(F.expr("substring(body, length(regexp_extract(lower(body), '^[a-z]+ ', 0)) + 1)"))
    kind = (
        F.when(F.size("media") > 0, "media")
        .when(field.isNotNull(), "correction")
        .when(low.isin(CONFIRM_WORDS), "confirm")
        .when(low.isin(CANCEL_WORDS), "cancel")
        .otherwise("other")
    )
    total_text = F.regexp_replace(F.translate(F.col("_value"), "€", ""), ",", ".")
    return messages.select("*", kind.alias("kind"), field.alias("_field"), value.alias("_value")).select(
        "*",
        F.when(F.col("kind") == "correction", F.col("_field")).alias("field"),
        F.when((F.col("kind") == "correction") & (F.col("_field") == "date"), parse_day_first(F.col("_value")))
        .alias("date_value"),
        F.when((F.col("kind") == "correction") & (F.col("_field") == "total"),
               strip(total_text).try_cast("decimal(18,2)")).alias("total_value"),
        F.when((F.col("kind") == "correction") & F.col("_field").isin("supplier", "invoice"),
               F.nullif(F.col("_value"), F.lit(""))).alias("text_value"),
    ).drop("_field", "_value")


ORDER = ["received_at", "msg_seq"]
DAY = "to_date(received_at)"


def with_segments(classified: DataFrame) -> DataFrame:
    """Add ``seg``: the number of confirms and cancels the sender sent up to this message.

    Messages that have it stay as they are, so jobs can store it once for all that follows.
    """
    if "seg" in classified.columns:
        return classified
    return running_sum(classified, F.col("kind").isin("confirm", "cancel").cast("int"), "sender", ORDER, F.expr(DAY), "seg")


def _bursts(photos: DataFrame, window_seconds: int) -> DataFrame:
    """Number each sender's bursts: a burst ends with its segment or before a photo ``window_seconds`` after the last one.

    The photo before the first one of a day is the last one of an earlier day.
    """
    place = F.struct("received_at", "msg_seq", "seg")
    daily = Window.partitionBy("sender", "_day").orderBy(*ORDER)
    earlier = Window.partitionBy("sender").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    dated = photos.withColumn("_day", F.expr(DAY))
    last = dated.groupBy("sender", "_day").agg(F.max(place).alias("_last")).select(
        "sender", "_day", F.max("_last").over(earlier).alias("_earlier"))
    known = dated.withColumn("_photo_before", F.lag(place).over(daily)).join(last, ["sender", "_day"]).withColumn(
        "_photo_before", F.coalesce("_photo_before", "_earlier"))
    joins = (F.col("_photo_before.seg") == F.col("seg")) & (
        F.col("received_at") < F.timestamp_add("SECOND", F.lit(window_seconds), F.col("_photo_before.received_at")))
    return running_sum(known, F.when(joins, 0).otherwise(1), "sender", ORDER, F.col("_day"), "burst")


def batch_submissions(classified: DataFrame, window_seconds: int = 180) -> DataFrame:
    """Assign each photo message to its approval batch: (sender, batch_start, seg) and the batch's ``first_photo``."""
    photos = with_segments(classified).where(F.col("kind") == "media")
    grouped = _bursts(photos, window_seconds).groupBy("sender", "seg", "burst").agg(
        F.sort_array(F.collect_list(F.struct("received_at", "msg_seq"))).alias("photos"))
    init = F.struct(F.lit(None).cast("struct<received_at:timestamp_ntz,msg_seq:bigint>").alias("first"), F.array().cast(
        "array<struct<msg_seq:bigint,batch_start:timestamp_ntz,first_photo:bigint>>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        fresh = acc["first"].isNull() | (x["received_at"] >= F.timestamp_add("SECOND", F.lit(window_seconds),
                                                                            acc["first"]["received_at"]))
        first = F.when(fresh, x).otherwise(acc["first"])
        return F.struct(first.alias("first"), F.concat(acc["out"], F.array(F.struct(
            x["msg_seq"].alias("msg_seq"), first["received_at"].alias("batch_start"), first["msg_seq"].alias("first_photo")))).alias("out"))

    folded = grouped.select("sender", "seg", F.inline(F.aggregate("photos", init, step)["out"]))
    return folded.select("msg_seq", "sender", "batch_start", "seg", "first_photo")


def resolve_approvals(classified: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: its photos and how it ended.

    The last batch of a segment takes the confirm or cancel that closes the segment
    (``confirmed`` / ``cancelled``), or stays ``open`` (open batches never expire);
    earlier batches of a segment were replaced by a newer photo and are ``superseded``.
    Replies with no open batch do nothing.
    """
    per_batch = batches.groupBy("sender", "seg", "batch_start", "first_photo").agg(F.count(F.lit(1)).alias("photos"))
    last = per_batch.groupBy("sender", "seg").agg(F.max(F.struct("batch_start", "first_photo")).alias("_last"))
    closers = with_segments(classified).where(F.col("kind").isin("confirm", "cancel")).select(
        "sender", (F.col("seg") - 1).alias("seg"), F.col("kind").alias("_closer"), F.col("received_at").alias("_closed_at"))
    is_last = F.struct("batch_start", "first_photo") == F.col("_last")
    status = (
        F.when(~is_last, "superseded")
        .when(F.col("_closer") == "confirm", "confirmed")
        .when(F.col("_closer") == "cancel", "cancelled")
        .otherwise("open")
    )
    return (
        per_batch.join(last, ["sender", "seg"])
        .join(closers, ["sender", "seg"], "left")
        .select("sender", "seg", "batch_start", "first_photo", "photos", status.alias("status"), F.when(is_last, F.col("_closed_at")).alias("resolved_at"))
    )


def apply_corrections(classified: DataFrame, batches: DataFrame, invoices: DataFrame) -> DataFrame:
    """Overwrite fields of the invoices of the batch that was open when each correction came.

    Per (batch, field) only the latest parsable correction matters: it changes the
    invoices whose photo came before it; photos added later keep their values.
    ``invoices`` has msg_seq, reply_id, invoice_index, supplier_name, date_text,
    invoice_number and total_text; its other columns are kept.
    """
    segs = with_segments(classified)
    photos = batches.join(segs.select("msg_seq", "received_at"), "msg_seq")
    marks = photos.select("sender", "seg", "received_at", "msg_seq", "batch_start").unionByName(
        segs.where(F.col("kind") == "correction").select(
            "sender", "seg", "received_at", "msg_seq", F.lit(None).cast("timestamp_ntz").alias("batch_start")))
    w = Window.partitionBy("sender", "seg").orderBy("received_at", "msg_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    open_batch = marks.withColumn("open_batch", F.last("batch_start", ignorenulls=True).over(w)).where(
        F.col("batch_start").isNull() & F.col("open_batch").isNotNull())
    value = F.coalesce(F.col("date_value").cast("string"), F.col("total_value").cast("string"), F.col("text_value"))
    corr = open_batch.join(segs.select("msg_seq", "field", value.alias("value")), "msg_seq").where(
        F.col("value").isNotNull())
    last = corr.groupBy("sender", "seg", "open_batch", "field").agg(
        F.max_by(F.struct("value", "received_at", "msg_seq"), F.struct("received_at", "msg_seq")).alias("c"))
    pivoted = last.groupBy("sender", "seg", "open_batch").pivot("field", CORRECTION_FIELDS).agg(F.first("c"))
    inv = invoices.join(photos.select("msg_seq", "sender", "seg", "batch_start", F.col("received_at").alias("_t")),
                        "msg_seq")
    joined = inv.join(pivoted.withColumnRenamed("open_batch", "batch_start"), ["sender", "seg", "batch_start"], "left")

    def after(f: str) -> Column:
        c = F.col(f)
        return c.isNotNull() & (F.struct(c["received_at"], c["msg_seq"]) > F.struct(F.col("_t"), F.col("msg_seq")))

    fields = {"msg_seq", "reply_id", "invoice_index", "supplier_name", "date_text", "invoice_number", "total_text"}
    return joined.select(
        "msg_seq", "reply_id", "invoice_index", "sender", "batch_start", *[c for c in invoices.columns if c not in fields],
        F.when(after("supplier"), F.col("supplier.value")).otherwise(F.col("supplier_name")).alias("supplier_name"),
        F.when(after("date"), F.col("date.value")).otherwise(F.col("date_text")).alias("date_text"),
        F.when(after("invoice"), F.col("invoice.value")).otherwise(F.col("invoice_number")).alias("invoice_number"),
        F.when(after("total"), F.col("total.value")).otherwise(F.col("total_text")).alias("total_text"),
    )
