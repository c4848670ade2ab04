"""Supplier payables: entries, balances, aging, statements and audit views.

Deliveries, returns and advances are aggregated per supplier before they are joined,
so every join is between per-supplier rows (one row per supplier, which Spark
broadcasts only when its measured size is under the broadcast threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null, match_key, strip, strip_lower_key, title_case
from tillroll.operators.documents import alias_key
from tillroll.operators.ranking import running_sum
from tillroll.operators.stock import normalize_unit

MONEY_SUM = "decimal(28,2)"
BUCKETS = ("0-30", "31-60", "61-90", "90+")


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def _in_month(date_column: str, month: F.Column) -> F.Column:
    """The date lies in the month that starts with ``month``; a range, so that the scan can skip other months."""
    return (F.col(date_column) >= month) & (F.col(date_column) < F.add_months(month, 1))


def add_deliveries(deliveries: DataFrame, entries: DataFrame) -> DataFrame:
    """Append form entries with a non-blank supplier and amount > 0, unpaid."""
    name = strip(F.col("supplier_name"))
    ok = (name != "") & (F.col("amount") > 0)
    new = entries.where(F.coalesce(ok, F.lit(False))).select(
        "delivery_id", name.alias("supplier_name"), "delivery_date", "amount",
        blank_to_null(F.col("description")).alias("description"), F.lit(False).alias("paid"))
    return deliveries.select(*new.columns).unionByName(new)


def add_returns(returns: DataFrame, entries: DataFrame) -> DataFrame:
    """Append return entries; the supplier is stripped and title-cased, no invoice number."""
    name = strip(F.col("supplier_name"))
    ok = (name != "") & (F.col("amount") > 0)
    new = entries.where(F.coalesce(ok, F.lit(False))).select(
        "return_id", title_case(name).alias("supplier_name"), "return_date", "amount",
        blank_to_null(F.col("description")).alias("description"),
        F.lit(None).cast("string").alias("invoice_number"))
    return returns.select(*new.columns).unionByName(new)


def add_advances(advances: DataFrame, entries: DataFrame) -> DataFrame:
    """Append prepayments of at least 1 with a non-blank supplier; blank notes become null."""
    name = strip(F.col("supplier_name"))
    ok = (name != "") & (F.col("amount") >= 1)
    new = entries.where(F.coalesce(ok, F.lit(False))).select(
        "advance_id", name.alias("supplier_name"), "amount",
        blank_to_null(F.col("note")).alias("note"), "advance_date")
    return advances.select(*new.columns).unionByName(new)


def set_paid(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Set ``paid`` from (delivery_id, paid) changes; unknown ids change nothing."""
    ch = changes.select("delivery_id", F.col("paid").alias("_paid"))
    return deliveries.join(ch, "delivery_id", "left").withColumn(
        "paid", F.coalesce(F.col("_paid"), F.col("paid"))).drop("_paid")


def settle_suppliers(deliveries: DataFrame, names: list[str]) -> DataFrame:
    """Mark paid every unpaid delivery whose lower(trim(name)) matches a listed name."""
    keys = sorted({n.strip(" ").lower() for n in names})
    hit = match_key(F.col("supplier_name")).isin(keys) if keys else F.lit(False)
    changed = ~F.col("paid") & hit
    return deliveries.select("*", changed.alias("changed")).withColumn("paid", F.col("paid") | F.col("changed"))


def delete_by_id(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Remove rows whose ``key`` is listed; missing ids are ignored."""
    return table.join(ids.select(key).distinct(), key, "left_anti")


def delete_deliveries(deliveries: DataFrame, lines: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove deliveries and, by cascade, their lines. Stock is not reversed."""
    gone = ids.select("delivery_id").distinct()
    return deliveries.join(gone, "delivery_id", "left_anti"), lines.join(gone, "delivery_id", "left_anti")


def supplier_balances(deliveries: DataFrame, returns: DataFrame, advances: DataFrame) -> DataFrame:
    """Per exact delivery supplier name: ordered, paid, returned, advances, outstanding and owed.

    Returns match the exact name; advances match the stripped, lower-cased name, so
    several spellings of one supplier each receive the same advance.
    """
    d = deliveries.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("amount").cast(MONEY_SUM).alias("ordered"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("amount"))), _zero()).cast(MONEY_SUM).alias("paid"),
        F.max("delivery_date").alias("last_delivery"),
    )
    r = returns.groupBy("supplier_name").agg(F.sum("amount").cast(MONEY_SUM).alias("returned"))
    a = advances.groupBy(strip_lower_key(F.col("supplier_name")).alias("_key")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("advances"))
    out = (
        d.join(r, "supplier_name", "left")
        .withColumn("_key", strip_lower_key(F.col("supplier_name")))
        .join(a, "_key", "left")
        .withColumns({"returned": F.coalesce("returned", _zero()), "advances": F.coalesce("advances", _zero())})
    )
    outstanding = (F.col("ordered") - F.col("paid") - F.col("returned")).cast(MONEY_SUM)
    return out.select(
        "supplier_name", "deliveries", "ordered", "paid", "returned", "advances",
        outstanding.alias("outstanding"),
        (outstanding - F.col("advances")).cast(MONEY_SUM).alias("owed"),
        "last_delivery",
    )


def age_deliveries(deliveries: DataFrame, as_of) -> DataFrame:
    """Age in days and bucket of each unpaid delivery; future dates fall in 0-30."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("delivery_date"))
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("90+")
    return deliveries.where(~F.col("paid")).select(
        "delivery_id", "supplier_name", "amount", age.alias("age_days"), bucket.alias("bucket"))


def supplier_aging(aged: DataFrame) -> DataFrame:
    """Unpaid amount per supplier in the four buckets, zero-filled, and their sum."""
    def bucket_sum(b: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col("amount"))), _zero()).cast(MONEY_SUM)

    return aged.groupBy("supplier_name").agg(
        bucket_sum("0-30").alias("d0_30"), bucket_sum("31-60").alias("d31_60"),
        bucket_sum("61-90").alias("d61_90"), bucket_sum("90+").alias("d90_plus"),
        F.sum("amount").cast(MONEY_SUM).alias("unpaid"),
    )


def payables_kpis(balances: DataFrame, deliveries: DataFrame, as_of) -> DataFrame:
    """Total outstanding (negatives included), spend in the month of ``as_of``, suppliers owed."""
    month = F.trunc(F.lit(as_of).cast("date"), "month")
    b = balances.agg(
        F.coalesce(F.sum("outstanding"), _zero()).cast(MONEY_SUM).alias("total_outstanding"),
        F.count_if(F.col("outstanding") > 0).alias("suppliers_owed"))
    spend = deliveries.where(_in_month("delivery_date", month)).agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SUM).alias("month_spend"))
    return b.crossJoin(F.broadcast(spend)).select("total_outstanding", "month_spend", "suppliers_owed")


def search_suppliers(balances: DataFrame, term: str | None, regex: bool = False) -> DataFrame:
    """Balances whose name contains the stripped term, ignoring case; a literal match unless ``regex``."""
    t = (term or "").strip()
    if not t:
        return balances
    if regex:
        return balances.where(F.col("supplier_name").rlike("(?i)" + t))
    return balances.where(F.lower(F.col("supplier_name")).contains(t.lower()))


def top_outstanding(balances: DataFrame, aging: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest positive balances with urgency from the oldest non-empty bucket."""
    top = (
        balances.where(F.col("outstanding") > 0)
        .orderBy(F.col("outstanding").desc(), F.col("supplier_name").asc())
        .limit(n)
    )
    urgency = (
        F.when(F.col("d90_plus") > 0, "90+").when(F.col("d61_90") > 0, "61-90")
        .when(F.col("d31_60") > 0, "31-60").when(F.col("d0_30") > 0, "0-30")
    )
    rank = F.row_number().over(Window.orderBy(F.col("outstanding").desc(), F.col("supplier_name").asc()))
    return top.join(aging, "supplier_name", "left").select(
        rank.alias("rank"), "supplier_name", "outstanding", urgency.alias("urgency"))


def supplier_statement(deliveries: DataFrame, returns: DataFrame, advances: DataFrame, balances: DataFrame,
                       supplier: str, month) -> DataFrame:
    """One supplier's deliveries in a month, all its returns and advances, plus all-time totals."""
    m = F.lit(month).cast("date")
    d = deliveries.where((F.col("supplier_name") == supplier) & _in_month("delivery_date", m)).select(
        F.lit("delivery").alias("kind"), F.col("delivery_id").alias("id"),
        F.col("delivery_date").alias("entry_date"), F.col("amount").cast(MONEY_SUM).alias("amount"))
    r = returns.where(F.col("supplier_name") == supplier).select(
        F.lit("return").alias("kind"), F.col("return_id").alias("id"),
        F.col("return_date").alias("entry_date"), F.col("amount").cast(MONEY_SUM).alias("amount"))
    a = advances.where(strip_lower_key(F.col("supplier_name")) == supplier.lower()).select(
        F.lit("advance").alias("kind"), F.col("advance_id").alias("id"),
        F.col("advance_date").alias("entry_date"), F.col("amount").cast(MONEY_SUM).alias("amount"))
    rows = d.unionByName(r).unionByName(a)
    pos = F.row_number().over(Window.partitionBy("kind").orderBy(F.col("entry_date").desc(), F.col("id").desc()))
    listed = rows.select("kind", pos.alias("position"), "id", "entry_date", "amount")
    bal = balances.where(F.col("supplier_name") == supplier)
    totals = bal.select(F.inline(F.array(
        F.struct(F.lit("delivery").alias("kind"), F.col("ordered").alias("amount")),
        F.struct(F.lit("return").alias("kind"), F.col("returned").alias("amount")),
        F.struct(F.lit("advance").alias("kind"), F.col("advances").alias("amount")),
    ))).select("kind", F.lit(0).alias("position"), F.lit(None).cast("bigint").alias("id"),
               F.lit(None).cast("date").alias("entry_date"), F.col("amount").cast(MONEY_SUM).alias("amount"))
    return listed.unionByName(totals)


def delivery_audit(deliveries: DataFrame, lines: DataFrame, zone: str = "Europe/Athens", n: int = 50,
                   recent: int = 20) -> DataFrame:
    """The ``n`` newest deliveries with their line counts and local creation time.

    The top-n is taken first; only lines of those n deliveries are counted.
    """
    order = [F.col("created_at").desc(), F.col("delivery_id").desc()]
    top = deliveries.orderBy(*order).limit(n)
    counts = lines.join(top.select("delivery_id"), "delivery_id", "left_semi").groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"))
    pos = F.row_number().over(Window.orderBy(*order))
    return top.join(counts, "delivery_id", "left").select(
        pos.alias("position"), "delivery_id", "supplier_name", "amount",
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("created_at")).alias("created_local"),
    ).withColumn("recent", F.col("position") <= recent)


def audit_by_supplier(audit: DataFrame) -> DataFrame:
    return audit.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def supplier_month_matrix(deliveries: DataFrame) -> DataFrame:
    """Supplier x month spend, zero-filled, with supplier, month and grand totals.

    Each supplier's months are gathered into a map (bounded by the number of calendar
    months) and laid over the list of all delivery months, so the dense grid needs no
    pairwise join. The totals come from one ``cube`` over the sparse cells.
    """
    cells = deliveries.groupBy("supplier_name", F.trunc("delivery_date", "month").alias("month")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"))
    months = cells.agg(F.sort_array(F.collect_set("month")).alias("months"))
    per_supplier = cells.groupBy("supplier_name").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias("spend"))
    dense = per_supplier.crossJoin(F.broadcast(months)).select(
        "supplier_name",
        F.inline(F.transform("months", lambda m: F.struct(
            m.alias("month"), F.coalesce(F.try_element_at("spend", m), _zero()).alias("amount")))),
    )
    totals = (
        cells.cube("supplier_name", "month")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("amount"), F.grouping_id().alias("_g"))
        .where(F.col("_g") != 0)
        .drop("_g")
    )
    return dense.unionByName(totals)


def purchase_price_changes(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered lines whose unit price differs from the last one of the same supplier, item and unit.

    Suppliers and items are compared stripped and in lower case. Lines without a price, a
    description or a stored delivery are passed over; quantities do not matter.
    """
    named = lines.where("unit_price IS NOT NULL").select(
        "line_id", "delivery_id", strip_lower_key(F.col("description")).alias("item"), normalize_unit(F.col("unit")).alias("unit"), "unit_price")
    bought = named.where("item != ''").join(deliveries.select(
        "delivery_id", strip_lower_key(F.col("supplier_name")).alias("supplier"), "delivery_date", "created_at"), "delivery_id")
    order = Window.partitionBy("supplier", "item", "unit").orderBy("created_at", "delivery_id", "line_id")
    before = F.col("previous_price").cast("double")
    return bought.withColumn("previous_price", F.lag("unit_price").over(order)).where("unit_price != previous_price").select(
        "line_id", "supplier", "item", "unit", "delivery_date", "previous_price", "unit_price",
        ((F.col("unit_price") - F.col("previous_price")).cast("double") / F.nullif(before, F.lit(0.0)) * 100.0).alias("change_pct"))


def allocate_credits(deliveries: DataFrame, returns: DataFrame, advances: DataFrame) -> DataFrame:
    """What is really open on each unpaid delivery once returns and advances are set off, oldest deliveries first.

    Suppliers are told apart by ``alias_key``. Their deliveries are summed month by month, so a
    large supplier is spread over tasks. Amounts of zero or less take no part.
    """
    supplier = alias_key(F.col("supplier_name")).alias("supplier")
    credit = returns.where("amount > 0").select(supplier, "amount").unionByName(advances.select(supplier, "amount")).groupBy("supplier").agg(
        F.sum("amount").alias("_credit"))
    unpaid = deliveries.where("NOT paid AND amount > 0").select("delivery_id", supplier, "delivery_date", "amount")
    due = running_sum(unpaid, F.col("amount"), "supplier", ["delivery_date", "delivery_id"], F.trunc("delivery_date", "month"), "_due")
    left = F.coalesce("_credit", F.lit(0)) - (F.col("_due") - F.col("amount"))
    credited = F.greatest(F.least(F.col("amount"), left), F.lit(0)).cast(MONEY_SUM)
    return due.join(credit, "supplier", "left").select(
        "delivery_id", "supplier", "delivery_date", "amount", credited.alias("credited"), (F.col("amount") - credited).cast(MONEY_SUM).alias("open_amount"))
