"""Incremental sales ingestion into growing tables, and the jobs that read its audit trail.

A run reads each landed row once and writes what it found; all other tables are derived from
that. Every id keeps the sale that arrived first: a run stores a sale if no earlier run has its
id, or only one with a higher feed_row, which it then replaces. So files may come in any order.
Besides sales, items and quarantined rows, a run writes what it changes in stock and in the
hourly totals, replaced sales with a negative sign. Current figures are sums of these small
tables, and no run reads the sales of another day to update them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import sales_feed
from tillroll.operators import stock as St
from tillroll.operators.sales_reports import with_calendar
from tillroll.session import store_root
from tillroll.sources.run_store import RunStore
from tillroll.sources.tables import read_table, save_tables, spread

DEFAULT_RUN_AT = "2026-07-01 00:00:00"
STAGED_COLUMNS = ["kept", "feed_row", "fetch_id", "fetched_at", "reason", "transaction_id"] + \
    sales_feed.STORED_SALE_COLUMNS[1:] + ["items"]


def _run_id(run_at) -> str:
    return str(run_at).replace(" ", "T").replace(":", "")


def read_cursor(runs: RunStore, run: str | None = None):
    """The time of the last run (before ``run``) that found a valid sale, or None."""
    return runs.finished(run).where(F.element_at("figures", "valid") > 0).agg(F.max("run_at")).first()[0]


def current_sales(runs: RunStore, before: str | None = None) -> DataFrame | None:
    """Stored sales after all runs (before ``before``), without those that a later run replaced."""
    sales = runs.read("transactions", before)
    if sales is None:
        return None
    replaced = runs.read("accepted_sales", before).where("replaced_row IS NOT NULL").select(F.col("replaced_row").alias("feed_row"))
    return sales.join(replaced, "feed_row", "left_anti")


def ingest_batch(spark: SparkSession, feed: DataFrame, store: str, run_at=DEFAULT_RUN_AT, cursor="stored",
                 stock_items: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """One ingestion run of ``feed`` rows into ``store``; returns the sales this run stored.

    ``cursor="stored"`` takes rows after the last run that found a valid sale; None takes all.
    ``run_id`` (default: derived from ``run_at``) names the run; runs are named in their order.
    A repeated run sees what it saw the first time, so it leaves all tables as they are.
    """
    run, runs = run_id or _run_id(run_at), RunStore(spark, store)
    with runs.run(run, run_at) as attempt:
        if cursor == "stored":
            cursor = read_cursor(runs, run)
        validated = sales_feed.validate_sales(sales_feed.cursor_filter(sales_feed.parse_feed(feed), cursor))
        staged = attempt.write("staged_rows", validated.select(STAGED_COLUMNS))
        valid = staged.where("kept AND reason IS NULL")
        # written first: its size lets the stored ids be reduced to those of this run without a shuffle
        firsts = attempt.write("first_arrivals", valid.groupBy("transaction_id").agg(F.min("feed_row").alias("feed_row")))
        stored = current_sales(runs, before=run)
        if stored is None:
            accepted = firsts.withColumn("replaced_row", F.lit(None).cast("bigint"))
        else:
            held = stored.select("transaction_id", F.col("feed_row").alias("replaced_row")).join(firsts, "transaction_id", "left_semi")
            accepted = firsts.join(held, "transaction_id", "left").where("replaced_row IS NULL OR feed_row < replaced_row")
        accepted = attempt.write("accepted_sales", accepted)
        won = valid.join(accepted.select("feed_row"), "feed_row", "left_semi")
        month = F.trunc(F.to_date("timestamp"), "month").alias("month")
        sales = attempt.write("transactions", won.select(
            "feed_row", *sales_feed.STORED_SALE_COLUMNS, F.lit(run_at).cast("timestamp_ntz").alias("ingested_at"), month), "month")
        items = attempt.write("transaction_items", sales_feed.sale_items(won, "feed_row", "timestamp"), "month")

        rows = staged.agg(F.count(F.lit(1)).alias("fetched"), F.count_if(~F.col("kept")).alias("filtered"),
                          F.count_if(F.col("kept") & F.col("reason").isNotNull()).alias("rejected")).first().asDict()
        taken = accepted.agg(F.count(F.lit(1)).alias("inserted"), F.count("replaced_row").alias("replaced")).first().asDict()
        cleaned = rows["fetched"] - rows["filtered"] - rows["rejected"]
        attempt.figures = rows | taken | {"cleaned": cleaned, "valid": cleaned, "skipped": cleaned - taken["inserted"]}

        # each change with its sign: what this run stored, and what it replaced
        sold, sold_items = [(sales, 1)], [(items, 1)]
        replaced = accepted.where("replaced_row IS NOT NULL").select(F.col("replaced_row").alias("feed_row"))
        if taken["replaced"]:
            sold.append((stored.join(replaced, "feed_row", "left_semi"), -1))
            sold_items.append((runs.read("transaction_items", before=run).join(replaced, "feed_row", "left_semi"), -1))
        attempt.write("quarantine", sales_feed.quarantine(staged.where("kept"), won).unionByName(
            accepted.where("replaced_row IS NOT NULL").select(F.col("replaced_row").alias("feed_row"), "transaction_id", F.lit("duplicate").alias("reason"))))
        changes = _signed(sold, lambda df, sign: df.select(
            F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"), (sign * F.col("total")).alias("revenue"), sign.alias("sales")))
        attempt.write("total_changes", changes.groupBy("date", "hour").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("sales").alias("sales")))
        if stock_items is not None:
            moves = attempt.write("inventory_movements", _signed(sold_items, lambda df, sign: St.sale_stock_deduction(stock_items, df).withColumn(
                "movement_type", F.when(sign > 0, "out").otherwise("in"))))
            change = F.when(F.col("movement_type") == "out", -F.col("quantity")).otherwise(F.col("quantity"))
            attempt.write("stock_changes", moves.groupBy("item_id").agg(F.sum(change).alias("change")))
    return sales.drop("feed_row", "month")


def _signed(parts: list[tuple[DataFrame, int]], form) -> DataFrame:
    return reduce(DataFrame.unionByName, [form(df, F.lit(sign).cast("bigint")) for df, sign in parts])


def stock_after_sales(runs: RunStore, stock_items: DataFrame) -> DataFrame:
    """Stock items after the sales of all runs. Sales only take from stock, so it ends at zero at least in any order."""
    sold = runs.read("stock_changes").groupBy("item_id").agg(F.sum("change").alias("_change"))
    left = F.greatest(F.col("quantity") + F.coalesce("_change", F.lit(0)), F.lit(0)).cast("decimal(18,3)")
    return stock_items.join(sold, "item_id", "left").withColumn("quantity", left).drop("_change")


def sales_totals(runs: RunStore) -> DataFrame:
    """Per hour with sales: the revenue and sales of its day and its own sales, from the changes of all runs."""
    hours = runs.read("total_changes").groupBy("date", "hour").agg(F.sum("revenue").alias("_revenue"), F.sum("sales").alias("sales")).where("sales > 0")
    day = Window.partitionBy("date")
    return hours.select("date", "hour", F.sum("_revenue").over(day).cast("decimal(28,2)").alias("revenue"), "sales",
                        F.sum("sales").over(day).alias("day_sales"))


def run_history(runs: RunStore) -> DataFrame:
    """The audit log: one row per run with its counts, its status and, if it failed, its error."""
    counts = [F.element_at("figures", name).cast("int").alias(name) for name in (
        "fetched", "filtered", "rejected", "cleaned", "inserted", "replaced", "skipped")]
    return runs.history().select("run", "run_at", *counts, "status", F.col("error").alias("error_msg"))


def ingest_sales(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One run over the whole landed feed into an empty store, no cursor."""
    target = store or store_root(spark, "sales-store")
    return ingest_batch(spark, spread(read_table(spark, root, "pos_feed")), target, DEFAULT_RUN_AT, cursor=None,
                        stock_items=read_table(spark, root, "stock_items"))


def run_log(validated: DataFrame) -> DataFrame:
    """One audit row per fetch, each fetch run in (fetched_at, fetch_id) order against earlier ones.

    A valid sale is inserted by the run holding its id's first valid arrival in run
    order; every later valid arrival is skipped. Computed in one pass with a partial
    aggregate per id, not a loop over runs.
    """
    order = F.struct("fetched_at", "fetch_id", "feed_row")
    firsts = validated.groupBy("transaction_id").agg(
        F.min(F.when(F.col("reason").isNull(), order)).alias("_first")).where(F.col("_first").isNotNull()).select(
        F.col("_first.fetch_id").alias("fetch_id"))
    inserted = firsts.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("inserted"))
    per_fetch = validated.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("run_at"), F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    out = per_fetch.join(inserted, "fetch_id", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)))
    return out.select(
        "fetch_id", "run_at", F.col("fetched").cast("int").alias("fetched"), F.lit(0).alias("filtered"),
        F.col("rejected").cast("int").alias("rejected"),
        (F.col("fetched") - F.col("rejected")).cast("int").alias("cleaned"),
        F.col("inserted").cast("int").alias("inserted"),
        (F.col("fetched") - F.col("rejected") - F.col("inserted")).cast("int").alias("skipped"),
        F.lit("success").alias("status"))


def ingest_run_log(spark: SparkSession, root: str, store: str | None = None, run: str = "all") -> DataFrame:
    """Append the log of the landed fetches to the run-log table of ``store``."""
    validated = sales_feed.validate_sales(sales_feed.parse_feed(spread(read_table(spark, root, "pos_feed"))))
    with RunStore(spark, store or store_root(spark, "run-log")).run(run) as attempt:
        return attempt.write("fetch_runs", run_log(validated))


def ingest_health(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` latest runs, the last run's status and the stored sale count on every row."""
    from tillroll.plans.sales import load_sales

    data = load_sales(spark, root)
    log = run_log(data.validated)
    order = [F.col("run_at").desc(), F.col("fetch_id").desc()]
    top = log.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    last = top.where(F.col("rank") == 1).select(F.col("status").alias("last_status"))
    count = data.winners.agg(F.count(F.lit(1)).alias("stored_sales"))
    return top.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(count)).select(
        F.col("rank").cast("int").alias("rank"), "fetch_id", "run_at", "inserted", "status", "last_status",
        "stored_sales")


def purge_servers(spark: SparkSession, root: str, n: int = 3, store: str | None = None) -> DataFrame:
    """Remove the sales and items of the ``n`` busiest servers; write both tables and the counts."""
    from tillroll.plans.sales import load_sales

    target = store or store_root(spark, "purge")
    winners = save_tables(f"{target}/before", sales=load_sales(spark, root).winners)["sales"]
    servers = (
        winners.where(F.col("server").isNotNull()).groupBy("server").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("server").asc()).limit(n).select("server")
    )
    listed = save_tables(target, purged_servers=servers)["purged_servers"]
    kept, removed = winners.join(listed, "server", "left_anti"), winners.join(listed, "server", "left_semi")
    sales = with_calendar(kept).select(*sales_feed.STORED_SALE_COLUMNS, "month", F.size("items").cast("bigint").alias("items"))
    counts = removed.agg(F.count(F.lit(1)).alias("sales_removed"), F.coalesce(F.sum(F.size("items")), F.lit(0)).alias("items_removed"))
    saved = save_tables(target, transactions=sales, transaction_items=sales_feed.sale_items(kept), purge_counts=counts)
    return saved["transactions"].select("transaction_id", "server", "items")
