"""Stock keeping: units, receipts, sale deductions, manual adjustments and the ledger.

Items are matched by name, ignoring case. Quantities are never converted between
units. Balances that floor at zero go through ``ledger.floored_balances``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null, strip, title_case
from tillroll.operators.ledger import BALANCE, day_of, final_balances, floored_balances

# Raw unit spellings (Greek and English, lower-case) and the unit each one means.
UNIT_SPELLINGS = {
    "kg": ["κιλ", "κιλά", "kilo", "kg"],
    "gr": ["gr", "γρ", "gram", "grams", "γραμμάρια", "γραμμάριο", "500gr", "250gr", "100gr", "80gr"],
    "L": ["λίτρο", "λίτρα", "liter", "litre", "l", "lt", "λτ", "1l", "2l", "5l"],
    "ml": ["ml", "milliliter", "millilitre"],
    "pcs": ["τεμ", "τεμάχιο", "τεμάχια", "pcs", "pieces", "each", "piece", "τμχ", "τχ"],
    "box": ["box", "boxes", "κιβ", "κιβώτιο"],
    "pack": ["pack", "packs", "pkg"],
    "bunch": ["bunch", "ματσάκι", "ματσάκια"],
}


def unit_map_column() -> F.Column:
    pairs = [x for unit, spellings in UNIT_SPELLINGS.items() for s in spellings for x in (F.lit(s), F.lit(unit))]
    return F.create_map(*pairs)


def normalize_unit(unit: F.Column) -> F.Column:
    """Canonical unit: null or empty is pcs; a known spelling maps; anything else is kept, stripped."""
    key = F.lower(strip(unit))
    return F.when(unit.isNull() | (unit == ""), F.lit("pcs")).otherwise(
        F.coalesce(F.try_element_at(unit_map_column(), key), strip(unit)))


def normalize_units(lines: DataFrame) -> DataFrame:
    return lines.withColumn("unit", normalize_unit(F.col("unit")))


def stock_status(items: DataFrame) -> DataFrame:
    return items.select("item_id", "name", "quantity", "reorder_threshold", _status())


def stock_kpis(items: DataFrame) -> DataFrame:
    return items.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("quantity") <= F.col("reorder_threshold")).alias("low"),
        F.count_if(F.col("quantity") == 0).alias("out"),
    )


def set_reorder_thresholds(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply (item_id, threshold) changes; negative thresholds are rejected."""
    ok = changes.where(F.col("threshold") >= 0).select("item_id", F.col("threshold").alias("_new"))
    return items.join(ok, "item_id", "left").withColumn(
        "reorder_threshold", F.coalesce(F.col("_new").cast("decimal(18,3)"), F.col("reorder_threshold"))
    ).drop("_new")


def accepted_adjustments(items: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Manual changes for known items with quantity > 0 and type exactly ``in`` or ``out``."""
    return adjustments.join(items.select("item_id"), "item_id", "left_semi").where(
        (F.col("quantity") > 0) & F.col("movement_type").isin("in", "out")
    ).select(
        "adj_id", "item_id", "movement_type", "quantity",
        F.coalesce(blank_to_null(F.col("note")), F.lit("Manual adjustment")).alias("note"),
        F.lit("manual").alias("source"), "created_at",
    )


def adjust_stock(items: DataFrame, adjustments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply accepted manual changes in (created_at, adj_id) order; ``out`` floors at zero.

    Returns the item balances (item_id, quantity, changes) and the movement log.
    """
    moves = accepted_adjustments(items, adjustments)
    signed = F.when(F.col("movement_type") == "in", F.col("quantity")).otherwise(-F.col("quantity"))
    events = moves.select("item_id", "created_at", "adj_id", signed.alias("change"))
    openings = items.select("item_id", F.col("quantity").alias("opening"))
    order = ["created_at", "adj_id"]
    bal = floored_balances(events, openings, "item_id", order, "change", day_of("created_at"))
    return final_balances(bal, openings, "item_id", order), moves


def movement_log(moves: DataFrame, items: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest movements with item names."""
    order = [F.col("created_at").desc(), F.col("adj_id").desc()]
    top = moves.orderBy(*order).limit(n)
    return top.join(items.select("item_id", "name"), "item_id").select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "adj_id", "name", "movement_type", "quantity", "created_at")


def receivable_lines(lines: DataFrame) -> DataFrame:
    """Delivery lines that add stock: a non-blank description and quantity > 0."""
    desc = strip(F.col("description"))
    return lines.where((desc != "") & (F.col("quantity") > 0)).withColumn("_key", F.lower(desc))


def receipts(lines: DataFrame) -> DataFrame:
    """What ``receivable_lines`` add per item name: ``added``, ``in_movements`` and the ``first`` line, by lowest line_id."""
    first = F.struct(strip(F.col("description")).alias("description"), "unit")
    return lines.groupBy("_key").agg(
        F.sum("quantity").alias("added"), F.count(F.lit(1)).alias("in_movements"), F.min_by(first, "line_id").alias("first"))


def add_receipts(items: DataFrame, received: DataFrame) -> DataFrame:
    """Stock items after ``receipts``; names that are not tracked yet become title-cased items.

    A created item takes the description and normalised unit of its first line.
    """
    stock = items.select("item_id", "name", "unit", "quantity", F.lower("name").alias("_key"))
    return stock.join(received, "_key", "full").select(
        F.coalesce(F.col("name"), title_case(F.col("first.description"))).alias("name"),
        F.when(F.col("name").isNotNull(), F.col("unit")).otherwise(normalize_unit(F.col("first.unit"))).alias("unit"),
        (F.coalesce(F.col("quantity"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))).cast(BALANCE).alias("quantity"),
        F.coalesce(F.col("in_movements"), F.lit(0)).cast("bigint").alias("in_movements"),
        F.col("name").isNull().alias("created"), "_key")


def receive_stock(items: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add delivered quantities; returns the items after receiving and one in/delivery movement per line."""
    rl = receivable_lines(lines)
    moves = rl.join(items.select(F.lower("name").alias("_key"), "item_id"), "_key", "left").select(
        "line_id", "delivery_id", "_key", "item_id", F.lit("in").alias("movement_type"),
        "quantity", F.lit("delivery").alias("source"), F.col("delivery_id").alias("source_id"))
    return add_receipts(items, receipts(rl)), moves


def sale_stock_deduction(items: DataFrame, sold: DataFrame) -> DataFrame:
    """One out/sale movement per sold item matching a tracked item, with the full quantity."""
    stock = items.select("item_id", F.lower("name").alias("_key"))
    return sold.withColumn("_key", F.lower(strip(F.col("item_name")))).join(stock, "_key").select(
        "transaction_id", "item_index", "item_id", F.lit("out").alias("movement_type"),
        F.lit("sale").alias("source"), F.col("quantity").cast("int").alias("quantity"),
        F.concat(F.lit("Sale "), F.col("transaction_id")).alias("note"),
    )


def stock_ledger(items: DataFrame, lines: DataFrame, deliveries: DataFrame, sold: DataFrame,
                 adjustments: DataFrame) -> DataFrame:
    """The movement log: the balance of an item after every delivery line, sale item and manual change, floored at zero.

    ``sold`` holds stored sale items with the sale ``timestamp``. At equal times
    deliveries come first, then sales, then adjustments. A sale for an item that a
    delivery creates later is ignored. ``ledger_balances`` gives what is left at the end.
    """
    stock = items.select("item_id", "name", F.lower("name").alias("_key"), F.col("quantity").alias("opening"))
    rl = receivable_lines(lines).join(deliveries.select("delivery_id", "created_at"), "delivery_id", "left")
    deliv = rl.select("_key", F.col("created_at").alias("at"), F.lit(0).alias("kind"),
                      F.lit("").alias("ref"), F.col("line_id").alias("seq"), F.col("quantity").alias("change"))
    sales = sold.select(F.lower(strip(F.col("item_name"))).alias("_key"), F.col("timestamp").alias("at"),
                        F.lit(1).alias("kind"), F.col("transaction_id").alias("ref"),
                        F.col("item_index").cast("bigint").alias("seq"),
                        (-F.col("quantity")).cast("decimal(18,3)").alias("change"))
    moves = accepted_adjustments(items, adjustments).join(stock.select("item_id", "_key"), "item_id")
    adj = moves.select("_key", F.col("created_at").alias("at"), F.lit(2).alias("kind"), F.lit("").alias("ref"),
                       F.col("adj_id").alias("seq"),
                       F.when(F.col("movement_type") == "in", F.col("quantity")).otherwise(-F.col("quantity"))
                       .alias("change"))
    order = ["at", "kind", "ref", "seq"]
    # Items a delivery creates exist from their first receiving line on.
    created = deliv.join(stock.select("_key"), "_key", "left_anti").groupBy("_key").agg(
        F.min(F.struct(*order)).alias("_born"))
    tracked_sales = (
        sales.join(created, "_key", "left")
        .where(F.col("_born").isNull() | (F.struct(*order) > F.col("_born")))
        .drop("_born")
        .join(stock.select("_key").unionByName(created.select("_key")), "_key", "left_semi")
    )
    events = deliv.unionByName(tracked_sales).unionByName(adj)
    openings = stock.select("_key", "opening")
    return floored_balances(events, openings, "_key", order, "change", day_of("at"))


def ledger_balances(items: DataFrame, lines: DataFrame, log: DataFrame) -> DataFrame:
    """``_key``, ``name``, ``quantity`` and ``changes`` of each tracked or delivered item, from the written ``log``."""
    stock = items.select("name", F.lower("name").alias("_key"), F.col("quantity").alias("opening"))
    names = stock.select("_key", "name").unionByName(
        receivable_lines(lines).groupBy("_key").agg(
            F.min_by(title_case(strip(F.col("description"))), F.col("line_id")).alias("name"))
        .join(stock.select("_key"), "_key", "left_anti"))
    final = final_balances(log, stock, "_key", ["at", "kind", "ref", "seq"])
    return final.join(names, "_key").select("_key", "name", "quantity", "changes")


def _status() -> F.Column:
    """``out``, ``low`` (at or below a threshold above zero) or ``ok``."""
    q, t = F.col("quantity"), F.col("reorder_threshold")
    return F.when(q == 0, "out").when((q <= t) & (t > 0), "low").otherwise("ok").alias("status")


def reorder_sheet(balances: DataFrame, items: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What to reorder and from whom: status of each item of ``ledger_balances`` and its last purchase.

    The last purchase is the receivable line of the delivery stored last, by highest line_id; its
    price stays null if it has none. Items that a delivery created have no threshold.
    """
    thresholds = items.select(F.lower("name").alias("_key"), "reorder_threshold")
    bought = receivable_lines(lines).join(deliveries.select("delivery_id", "supplier_name", "delivery_date", "created_at"), "delivery_id")
    last = bought.groupBy("_key").agg(F.max_by(F.struct("supplier_name", "delivery_date", "unit_price"), F.struct("created_at", "line_id")).alias("last"))
    sheet = balances.join(thresholds, "_key", "left").join(last, "_key", "left").withColumn(
        "reorder_threshold", F.coalesce("reorder_threshold", F.lit(0)).cast("decimal(18,3)"))
    return sheet.select("name", "quantity", "reorder_threshold", _status(), F.col("last.supplier_name").alias("last_supplier"),
                        F.col("last.delivery_date").alias("last_delivery"), F.col("last.unit_price").alias("last_price"))


def reverse_deliveries(received: DataFrame, moves: DataFrame, delivery_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Undo the in/delivery movements of chosen deliveries.

    Per item r = the reversed quantity. At quantity - r <= 0 the item and all its
    movements go; otherwise one out/manual movement of r is added. Returns
    (remaining items, removed items, remaining movements, removed movements).
    """
    rev = moves.join(delivery_ids.select("delivery_id").distinct(), "delivery_id", "left_semi").groupBy("_key").agg(
        F.sum("quantity").alias("_r"))
    joined = received.join(rev, "_key", "left").withColumn("_left", F.col("quantity") - F.coalesce("_r", F.lit(0)))
    gone = F.col("_r").isNotNull() & (F.col("_left") <= 0)
    remaining = joined.where(~gone).select(
        "_key", "name", "unit", F.col("_left").cast(BALANCE).alias("quantity"),
        F.col("_r").alias("reversed"))
    removed = joined.where(gone).select("_key", "name", "unit", "quantity", F.col("_r").alias("reversed"))
    reversals = joined.where(~gone & F.col("_r").isNotNull()).select(
        "_key", F.lit("out").alias("movement_type"), F.col("_r").cast(BALANCE).alias("quantity"), F.lit("manual").alias("source"))
    kept = moves.join(removed.select("_key"), "_key", "left_anti").unionByName(reversals, allowMissingColumns=True)
    return remaining, removed, kept, moves.join(removed.select("_key"), "_key", "left_semi")
