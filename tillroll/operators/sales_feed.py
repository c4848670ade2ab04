"""Validation, normalisation and de-duplication of the landed point-of-sale feed.

One feed row holds one sale as JSON text. The jobs here are row-local (narrow) up
to the choice of the winning arrival per transaction id, which is one partial
aggregation keyed by id; a hot id is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import jsonv
from tillroll.functions.dates import iso_local, offset_seconds
from tillroll.functions.text import blank_to_null, strip

# Rejection reasons, in the order they are tested.
REASONS = (
    "not_json", "missing_id", "missing_timestamp", "missing_total", "missing_items",
    "bad_total", "bad_timestamp", "bad_items", "no_valid_item",
)

MAX_QUANTITY = 2**31 - 1

STORED_SALE_COLUMNS = ["transaction_id", "timestamp", "table_number", "server", "total", "payment_method"]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each payload once into a variant ``v``; null when it is not strict JSON."""
    return feed.withColumn("v", F.try_parse_json("payload")).withColumn(
        "is_object", F.col("v").isNotNull() & jsonv.is_object_text(F.col("payload"))
    )


def _item(x: Column, i: Column) -> Column:
    price = jsonv.field(x, "$.unit_price")
    qty = jsonv.field(x, "$.quantity")
    sub = jsonv.field(x, "$.subtotal")
    return F.struct(
        i.alias("item_index"),
        jsonv.as_string(x, "$.name").alias("item_name"),
        jsonv.as_string(x, "$.category").alias("category"),
        price.isNull().alias("price_absent"),
        jsonv.json_type(price).alias("price_type"),
        F.try_variant_get(price, "$", "double").alias("price_number"),
        F.try_variant_get(price, "$", "decimal(18,2)").alias("price_value"),
        jsonv.json_type(qty).alias("qty_type"),
        F.try_variant_get(qty, "$", "long").alias("qty_value"),
        jsonv.json_type(sub).alias("sub_type"),
        F.try_variant_get(sub, "$", "decimal(18,2)").alias("sub_value"),
    )


def _is_number_type(t: Column) -> Column:
    return t.isin(*jsonv.INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _valid_item(it: Column) -> Column:
    price_ok = it["price_absent"] | (_is_number_type(it["price_type"]) & (it["price_number"] >= 0) & it["price_value"].isNotNull())
    qty_ok = it["qty_type"].isin(*jsonv.INTEGER_TYPES) & it["qty_value"].between(1, MAX_QUANTITY)
    return F.coalesce(price_ok & qty_ok, F.lit(False))


def _clean_item(it: Column) -> Column:
    return F.struct(
        it["item_index"].alias("item_index"),
        it["item_name"].alias("item_name"),
        it["category"].alias("category"),
        F.when(_is_number_type(it["price_type"]), it["price_value"]).alias("unit_price"),
        it["qty_value"].cast("int").alias("quantity"),
        F.when(_is_number_type(it["sub_type"]), it["sub_value"]).alias("subtotal"),
    )


def validate_sales(parsed: DataFrame) -> DataFrame:
    """Add the normalised sale, its valid items and the first failing ``reason`` (null when valid).

    Required: transaction_id, timestamp, total and items present; total a JSON number
    >= 0 within the range that is stored; timestamp ISO; items a non-empty list with at least one item whose price is
    a number >= 0 (or absent) and whose quantity is an integer > 0, both within the range
    that is stored. Id and server are
    stripped, the method stripped and lower-cased, blanks become null, the total is
    rounded half up to cents and an offset timestamp is converted to UTC.

    The work is staged in three projections so each JSON field is located and typed
    once per row.
    """
    v = F.col("v")
    keys = ("transaction_id", "timestamp", "total", "items", "table", "server", "payment_method")
    fields = parsed.select("*", *[jsonv.field(v, f"$.{k}").alias(f"_{k}") for k in keys])
    typed = fields.select(
        "*",
        *[jsonv.json_type(F.col(f"_{k}")).alias(f"_{k}_t") for k in keys],
        F.transform(F.try_variant_get(F.col("_items"), "$", "array<variant>"), _item).alias("_all_items"),
    )
    ts_text = F.when(F.col("_timestamp_t") == "STRING", F.try_variant_get(F.col("_timestamp"), "$", "string"))
    staged = typed.select(
        "*",
        ts_text.alias("ts_text"),
        iso_local(ts_text).alias("_ts_local"),
        F.filter(F.col("_all_items"), _valid_item).alias("_valid_items"),
    )

    def text(k: str) -> Column:
        return F.when(F.col(f"_{k}_t") == "STRING", F.try_variant_get(F.col(f"_{k}"), "$", "string"))

    total_t = F.col("_total_t")
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("_transaction_id").isNull() | (F.col("_transaction_id_t") != "STRING"), "missing_id")
        .when(F.col("_timestamp").isNull(), "missing_timestamp")
        .when(F.col("_total").isNull(), "missing_total")
        .when(F.col("_items").isNull(), "missing_items")
        .when(~_is_number_type(total_t) | (F.try_variant_get(F.col("_total"), "$", "double") < 0)
              | F.try_variant_get(F.col("_total"), "$", "decimal(18,2)").isNull(), "bad_total")
        .when(F.col("_ts_local").isNull(), "bad_timestamp")
        .when(F.col("_all_items").isNull() | (F.size("_all_items") == 0), "bad_items")
        .when(F.size("_valid_items") == 0, "no_valid_item")
    )
    out = staged.select(
        *parsed.columns,
        reason.alias("reason"),
        strip(text("transaction_id")).alias("transaction_id"),
        "ts_text",
        F.timestamp_add("SECOND", -offset_seconds(F.col("ts_text")), F.col("_ts_local")).alias("timestamp"),
        F.when(F.col("_table_t").isin(*jsonv.INTEGER_TYPES), F.try_variant_get(F.col("_table"), "$", "int"))
        .alias("table_number"),
        blank_to_null(text("server")).alias("server"),
        F.lower(blank_to_null(text("payment_method"))).alias("payment_method"),
        F.try_variant_get(F.col("_total"), "$", "decimal(18,2)").alias("total"),
        F.transform("_valid_items", _clean_item).alias("items"),
    )
    return out


def cursor_filter(parsed: DataFrame, cursor) -> DataFrame:
    """Add ``kept``: the timestamp, offset dropped, is strictly after ``cursor``.

    Rows without a parsable timestamp, and rows that are not JSON objects, are kept
    so validation can reject them. With no cursor every row is kept.
    """
    if cursor is None:
        return parsed.withColumn("kept", F.lit(True))
    local = iso_local(F.when(F.col("is_object"), jsonv.as_string(F.col("v"), "$.timestamp")))
    cut = F.lit(cursor).cast("timestamp_ntz")
    return parsed.withColumn("kept", F.coalesce(local > cut, F.lit(True)))


def winning_sales(validated: DataFrame, with_items: bool = True) -> DataFrame:
    """One row per stripped transaction id: the valid sale with the lowest feed_row.

    Callers that need only sale headers leave out the items, which are most of a row.

    The validity test sits inside the aggregate (``min_by`` skips null orderings)
    rather than in a filter, which the optimizer would push below the projection and
    so parse every payload twice. ``min_by`` is partially aggregated per map
    partition, so an id reused by thousands of unrelated sales still ships one row per
    partition to its reducer.
    """
    keep = ["feed_row", "fetch_id", "fetched_at"] + STORED_SALE_COLUMNS[1:] + ["items"] * with_items
    order = F.when(F.col("reason").isNull(), F.col("feed_row"))
    best = F.min_by(F.struct(*keep), order).alias("s")
    return (
        validated.groupBy("transaction_id")
        .agg(best)
        .where(F.col("s").isNotNull())
        .select("transaction_id", "s.*")
    )


def stored_sales(winners: DataFrame, ingested_at) -> DataFrame:
    """The stored sale header rows with ``ingested_at``."""
    at = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp_ntz")
    return winners.select(*STORED_SALE_COLUMNS, at.alias("ingested_at"))


def sale_items(winners: DataFrame, *extra: str) -> DataFrame:
    """One row per valid item of each winning sale, with the sale's month and its ``extra`` columns."""
    return winners.select(
        "transaction_id", F.trunc(F.to_date("timestamp"), "month").alias("month"),
        F.explode("items").alias("it"), *extra,
    ).select(
        *extra,
        "transaction_id",
        F.col("it.item_index").alias("item_index"),
        F.col("it.item_name").alias("item_name"),
        F.col("it.category").alias("category"),
        F.col("it.unit_price").alias("unit_price"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.subtotal").alias("subtotal"),
        "month",
    )


def quarantine(validated: DataFrame, winners: DataFrame) -> DataFrame:
    """Every row not stored as a sale, with its reason; losing valid arrivals are ``duplicate``.

    Row status comes from a left join with the winners on feed_row, a unique key with
    no hot values; the filter sits above the join so each payload is parsed once on
    this side.
    """
    won = winners.select("feed_row", F.lit(True).alias("_won"))
    return (
        validated.select("feed_row", "transaction_id", "reason")
        .join(won, "feed_row", "left")
        .where(~F.coalesce(F.col("_won"), F.lit(False)))
        .select("feed_row", "transaction_id", F.coalesce("reason", F.lit("duplicate")).alias("reason"))
    )
