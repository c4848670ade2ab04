"""Continuous sales ingestion with Structured Streaming.

The landed feed is read as a file stream; each micro-batch is a run of the batch ingestion
job (``plans.ingest.ingest_batch``) named after the batch. A batch that is replayed after a
restart is the same run again, so nothing is stored or deducted twice, and files may come in
any order. Each run notes what it changes in the hourly totals, late sales included.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.ingest import current_sales, ingest_batch, sales_totals
from tillroll.session import store_root
from tillroll.sources.run_store import RunStore
from tillroll.sources.tables import BATCH_BYTES, SCHEMAS, read_table, spread


def feed_stream(spark: SparkSession, root: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The landed feed in micro-batches of whole files, ``bytes_per_batch`` together, one file at least."""
    return (
        spark.readStream.schema(SCHEMAS["pos_feed"]).option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{root.rstrip('/')}/pos_feed*.parquet")
    )


def run_stream(spark: SparkSession, root: str, store: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Consume everything landed so far (``availableNow``) and stop; safe to call again."""
    stock = read_table(spark, root, "stock_items")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
        ingest_batch(spark, spread(batch), store, run_at=now, cursor=None, stock_items=stock, run_id=f"batch-{batch_id:010d}")

    query = (
        feed_stream(spark, root, bytes_per_batch).writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_sales_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored sales after streaming the feed of a folder into ``store``."""
    target = store or store_root(spark, "sales-stream")
    run_stream(spark, root, target)
    return current_sales(RunStore(spark, target)).drop("feed_row", "run", "month")


def live_sales_totals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Revenue per day and sales per hour after streaming the feed of a folder into ``store``."""
    target = store or store_root(spark, "live-totals")
    run_stream(spark, root, target)
    return sales_totals(RunStore(spark, target))
