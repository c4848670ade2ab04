"""Supplier invoice intake: reader replies to typed invoices, cleaning, duplicate checks and posting.

A reply is the text a document reader returned for one attempt at one document or
chat photo. Parsing keeps every field as JSON text (numbers included) so amounts
such as ``€44.00`` or quantities such as ``2kg`` survive until ``clean_lines`` and
``clean_amount`` turn them into decimals.
"""

from __future__ import annotations

import calendar
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import jsonv
from tillroll.functions.dates import iso_date
from tillroll.functions.text import match_key, strip, title_case
from tillroll.operators.stock import normalize_unit

UNKNOWN_SUPPLIER = "Unknown Supplier"


def unfence(text: Column) -> Column:
    """Strip white space, then a leading code fence (with an optional json tag) up to the next fence."""
    s = strip(text)
    inner = F.regexp_extract(s, r"(?s)^```(?:json)?(.*?)(?:```.*)?$", 1)
    return F.when(s.startswith("```"), strip(inner)).otherwise(s)


def parse_extractions(replies: DataFrame) -> DataFrame:
    """Classify each reply and parse it.

    outcome: ``overloaded`` for an error message that mentions 529 or overloaded; ``error``
    for other error messages, empty text or anything but a JSON object or array;
    ``label`` for an object answering a label request; ``not_invoice`` for an object
    flagged ``_not_invoice``; else ``invoice``. ``invoices`` counts the objects of an
    invoice reply. ``v`` holds the parsed JSON.
    """
    # Each step is a column of its own: one large expression would parse a reply wherever it uses the result.
    read = replies.withColumn("_body", unfence(F.col("reply"))).withColumn("v", F.try_parse_json("_body"))
    v, body = F.col("v"), F.col("_body")
    read = read.withColumns({
        "_object": v.isNotNull() & jsonv.is_object_text(body), "_array": v.isNotNull() & jsonv.is_array_text(body),
        "_not_invoice": F.coalesce(jsonv.as_bool(v, "$._not_invoice"), F.lit(False))})
    is_obj, is_arr = F.col("_object"), F.col("_array")
    raw = F.coalesce(F.col("reply"), F.lit(""))
    failed = strip(raw).startswith("Error code")
    outcome = (
        F.when(failed & (raw.contains("529") | F.lower(raw).contains("overloaded")), "overloaded")
        .when(failed | (F.coalesce(body, F.lit("")) == "") | ~(is_obj | is_arr), "error")
        .when(F.col("requested") == "label", F.when(is_obj, "label").otherwise("error"))
        .when(is_obj & F.col("_not_invoice"), "not_invoice")
        .otherwise("invoice")
    )
    count = F.when(is_obj, F.lit(1)).otherwise(F.size(F.try_variant_get(v, "$", "array<variant>")))
    return read.withColumn("outcome", outcome).select(
        *replies.columns, "outcome", "v",
        F.when(F.col("outcome") == "invoice", count).otherwise(F.lit(0)).cast("int").alias("invoices"),
    )


def invoice_objects(parsed: DataFrame) -> DataFrame:
    """One row per invoice object of invoice replies, with ``invoice_index`` and its variant ``inv``.

    Other replies have nothing to explode; a filter would be pushed below the parse and parse each reply again.
    """
    objs = F.coalesce(F.try_variant_get(F.col("v"), "$", "array<variant>"), F.array("v"))
    return parsed.select("*", F.posexplode(F.when(F.col("outcome") == "invoice", objs)).alias("invoice_index", "inv")).drop("v")


def normalize_supplier(name: Column) -> Column:
    """A null or empty name becomes ``Unknown Supplier``; then strip and title-case (blank gives empty)."""
    filled = F.when(name.isNull() | (name == ""), F.lit(UNKNOWN_SUPPLIER)).otherwise(name)
    return title_case(strip(filled))


def normalize_invoices(objects: DataFrame) -> DataFrame:
    """Raw invoice fields as text, the normalised supplier name, line count and missing-total flag."""
    inv = F.col("inv")
    items = F.try_variant_get(inv, "$.items", "array<variant>")
    total = jsonv.field(inv, "$.total")
    fields = objects.select(
        "*",
        jsonv.as_text(inv, "$.supplier_name").alias("supplier_raw"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("lines"),
        (total.isNull() | F.is_variant_null(total)).alias("total_missing"),
        jsonv.as_text(inv, "$.total").alias("total_text"),
        jsonv.as_text(inv, "$.invoice_date").alias("date_text"),
        jsonv.as_text(inv, "$.invoice_number").alias("invoice_number"),
        F.coalesce(jsonv.as_bool(inv, "$._is_return"), F.lit(False)).alias("is_return"),
        F.when(F.col("msg_seq").isNotNull(), F.lit("chat")).otherwise(F.lit("upload")).alias("channel"),
    )
    return fields.withColumn("supplier_name", normalize_supplier(F.col("supplier_raw")))


def flag_invoice_dates(invoices: DataFrame, as_of, stale_days: int = 60, future_days: int = 7) -> DataFrame:
    """Flag dates (ISO text, before repair) as ``invalid``, ``stale`` or ``future``; null otherwise."""
    d = iso_date(F.col("date_text"))
    today = F.lit(as_of).cast("date")
    flag = (
        F.when(F.col("date_text").isNull(), F.lit(None))
        .when(d.isNull(), "invalid")
        .when(F.datediff(today, d) > stale_days, "stale")
        .when(F.datediff(d, today) > future_days, "future")
    )
    return invoices.withColumn("flag", flag.cast("string"))


def repair_date(d: Column, as_of, window_days: int = 60) -> Column:
    """A missing date becomes ``as_of``; one over ``window_days`` old moves to the year of
    ``as_of`` when that lands within the window either side (29 February in a year
    without one becomes ``as_of``)."""
    today_py = date.fromisoformat(str(as_of)[:10])
    today = F.lit(today_py)
    leap = calendar.isleap(today_py.year)
    moved = F.try_make_timestamp_ntz(F.lit(today_py.year), F.month(d), F.dayofmonth(d),
                                     F.lit(0), F.lit(0), F.lit(0)).cast("date")
    feb29_gone = (F.month(d) == 2) & (F.dayofmonth(d) == 29) & F.lit(not leap)
    old = F.datediff(today, d) > window_days
    near = F.abs(F.datediff(moved, today)) <= window_days
    return (
        F.when(d.isNull(), today)
        .when(old & feb29_gone, today)
        .when(old & near, moved)
        .otherwise(d)
    )


def repair_invoice_dates(invoices: DataFrame, as_of) -> DataFrame:
    return invoices.withColumn("invoice_date", repair_date(iso_date(F.col("date_text")), as_of))


# Marks removed from amounts before they are read as numbers.
CURRENCY_MARKS = "€$£"


def clean_amount(text: Column) -> Column:
    """Read an amount such as ``€1,250.00``, ``1.250,00``, ``44,00`` or ``EUR 11.00`` as decimal(18,2).

    A three-letter currency code before or after the number is dropped. With both
    separators the later one is the decimal point; a lone comma followed by one or two
    digits is too. Other commas, and dots that repeat, group thousands.
    """
    s = F.regexp_replace(F.translate(text, CURRENCY_MARKS, ""), r"(?U)\s", "")
    s = F.regexp_replace(s, r"^[A-Za-z]{3}(?=[-0-9])|(?<=[0-9])[A-Za-z]{3}$", "")
    decimal_comma = s.rlike(r"^-?(\d+,\d{1,2}|\d{1,3}(\.\d{3})+,\d+)$")
    grouping_dots = s.rlike(r"^-?\d{1,3}(\.\d{3}){2,}$")
    plain = (
        F.when(decimal_comma, F.translate(F.translate(s, ".", ""), ",", "."))
        .when(grouping_dots, F.translate(s, ".", ""))
        .otherwise(F.translate(s, ",", ""))
    )
    return plain.try_cast("decimal(18,2)")


def clean_quantity(text: Column) -> tuple[Column, Column]:
    """Split ``2kg`` into (2, ``kg``); a plain number has no unit."""
    s = strip(F.translate(text, CURRENCY_MARKS, ""))
    num = F.regexp_extract(s, r"^(-?[0-9][0-9.,]*)\s*(.*)$", 1)
    unit = F.nullif(strip(F.regexp_extract(s, r"^(-?[0-9][0-9.,]*)\s*(.*)$", 2)), F.lit(""))
    qty = F.regexp_replace(num, ",", ".").try_cast("decimal(18,3)")
    return qty, unit


def day_first_date(text: Column) -> Column:
    """ISO, or day-first d/m/y with / . or -; month-only m/y means day 1. Two-digit years are 20yy."""
    s = strip(text)
    parts = F.split(s, r"[/.\-]")
    n = F.size(parts)
    y = F.element_at(parts, -1).try_cast("int")
    year = F.when(F.length(F.element_at(parts, -1)) == 2, y + 2000).otherwise(y)
    dmy = F.try_make_timestamp_ntz(year, F.element_at(parts, 2).try_cast("int"),
                                   F.element_at(parts, 1).try_cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    my = F.try_make_timestamp_ntz(year, F.element_at(parts, 1).try_cast("int"), F.lit(1),
                                  F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.coalesce(
        iso_date(s),
        F.when(s.rlike(r"^\d{1,2}[/.\-]\d{1,2}[/.\-](\d{2}|\d{4})$") & (n == 3), dmy),
        F.when(s.rlike(r"^\d{1,2}[/.\-](\d{2}|\d{4})$") & (n == 2), my),
    )


def _read_line(it: Column, i: Column) -> Column:
    quantity, unit = clean_quantity(jsonv.as_text(it, "$.quantity"))
    return F.struct(
        i.alias("line_index"),
        strip(jsonv.as_text(it, "$.description")).alias("description"),
        quantity.alias("quantity"),
        F.coalesce(F.nullif(jsonv.as_text(it, "$.unit"), F.lit("")), unit).alias("unit"),
        clean_amount(jsonv.as_text(it, "$.unit_price")).alias("unit_price"),
        clean_amount(jsonv.as_text(it, "$.subtotal")).alias("subtotal"),
    )


def _complete_line(line: Column) -> Column:
    derived = F.try_divide(line["subtotal"], F.nullif(line["quantity"], F.lit(0))).cast("decimal(18,2)")
    return line.withField("unit", normalize_unit(line["unit"])).withField(
        "unit_price", F.coalesce(line["unit_price"], derived))


def clean_invoice_fields(invoices: DataFrame) -> DataFrame:
    """Add the amount, date and kept lines of each invoice.

    ``amount`` is the total (0 when missing, positive for returns). ``clean_items`` are
    its lines with plain quantity, unit, price and subtotal; a missing price is subtotal /
    quantity. Lines with a subtotal of zero are packaging or empty rows and are dropped,
    unless the invoice is a return slip on which nothing has a price. ``clean_lines``
    counts the kept ones.
    """
    items = F.coalesce(F.try_variant_get(F.col("inv"), "$.items", "array<variant>"), F.array().cast("array<variant>"))
    amount = F.coalesce(clean_amount(F.col("total_text")), F.lit(0).cast("decimal(18,2)"))
    priced = F.exists("_read", lambda x: (F.coalesce(x["unit_price"], F.lit(0)) != 0) | (F.coalesce(x["subtotal"], F.lit(0)) != 0))
    kept = F.when(F.col("is_return") & ~priced, F.col("_read")).otherwise(
        F.filter("_read", lambda x: F.coalesce(x["subtotal"] != 0, F.lit(True))))
    return (
        invoices.withColumn("_read", F.transform(items, _read_line))
        .select(
            *invoices.columns,
            F.when(F.col("is_return"), F.abs(amount)).otherwise(amount).cast("decimal(18,2)").alias("amount"),
            day_first_date(F.col("date_text")).alias("clean_date"),
            F.transform(kept, _complete_line).alias("clean_items"),
        )
        .withColumn("clean_lines", F.size("clean_items").cast("bigint"))
    )


def invoice_lines(cleaned: DataFrame) -> DataFrame:
    """One row per kept line of cleaned invoices."""
    return cleaned.select("reply_id", "invoice_index", F.inline("clean_items"))


def known_invoices(table: DataFrame, is_return: Column | bool, date_column: str) -> DataFrame:
    """What duplicates are told by, of a stored table with ``supplier_name`` and ``amount``."""
    return table.select((F.lit(is_return) if isinstance(is_return, bool) else is_return).alias("_ret"),
                        match_key(F.col("supplier_name")).alias("_name"), F.col(date_column).alias("_date"), F.col("amount").alias("_amt"))


def flag_duplicates(invoices: DataFrame, *known: DataFrame, order: tuple[str, ...] = ("reply_id", "invoice_index"),
                    within: tuple[str, ...] = ()) -> DataFrame:
    """``duplicate``: one of the ``known_invoices`` or an earlier invoice of the same run has
    the same kind, loose supplier name, date and amount.

    Amounts are in cents, so the 0.01 tolerance is equality. ``order`` tells invoices apart and
    says which are earlier; ``within`` names columns whose groups don't see each other. The
    first of equal invoices is found by a partial aggregate and joined by ``order``, so no task
    gets all invoices that lack a supplier, a date and a total.
    """
    key = ["_ret", "_name", "_date", "_amt"]
    keyed = invoices.select("*", F.col("is_return").alias("_ret"), match_key(F.col("supplier_name")).alias("_name"),
                            F.col("invoice_date").alias("_date"), F.col("amount").alias("_amt"))
    firsts = keyed.groupBy(*key, *within).agg(F.min(F.struct(*order)).alias("_f")).select(
        *[F.col("_f")[name].alias(name) for name in order], F.lit(True).alias("_first"))
    stored = reduce(DataFrame.unionByName, known).distinct().withColumn("_stored", F.lit(True))
    return (
        keyed.join(stored, key, "left").join(firsts, list(order), "left")
        .withColumn("duplicate", F.col("_stored").isNotNull() | F.col("_first").isNull())
        .drop(*key, "_stored", "_first")
    )


def post_deliveries(flagged: DataFrame) -> DataFrame:
    """New non-return invoices as unpaid deliveries."""
    number = F.col("invoice_number")
    desc = F.when(number.isNotNull() & (number != ""), F.concat(F.lit("Invoice "), number)).otherwise(
        F.concat(F.lit("Invoice via "), F.col("channel")))
    return flagged.where(~F.col("is_return") & ~F.col("duplicate")).select(
        "reply_id", "invoice_index", "supplier_name", desc.alias("description"), F.lit(False).alias("paid"),
        F.col("invoice_date").alias("delivery_date"), "amount", F.col("clean_lines").alias("lines"))


def post_returns(flagged: DataFrame) -> DataFrame:
    """New return invoices as supplier returns; they never change stock."""
    number = F.col("invoice_number")
    desc = F.when(number.isNotNull() & (number != ""), F.concat(F.lit("Return Invoice "), number)).otherwise(
        F.concat(F.lit("Return Invoice via "), F.col("channel")))
    return flagged.where(F.col("is_return") & ~F.col("duplicate")).select(
        "reply_id", "invoice_index", "supplier_name", "invoice_number", desc.alias("description"),
        F.col("invoice_date").alias("return_date"), "amount")


def invoice_review(flagged: DataFrame) -> DataFrame:
    """Per invoice: line count and status (duplicate, else return, else new)."""
    status = F.when(F.col("duplicate"), "duplicate").when(F.col("is_return"), "return").otherwise("new")
    return flagged.select("reply_id", "invoice_index", "supplier_name", F.col("clean_lines").alias("lines"),
                          "amount", status.alias("status"))


def review_totals(flagged: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Per batch: its invoices, how many are duplicates, and the total of the others (returns add positively)."""
    return flagged.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if("duplicate").alias("duplicates"),
        F.coalesce(F.sum(F.when(~F.col("duplicate"), F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("total"))
