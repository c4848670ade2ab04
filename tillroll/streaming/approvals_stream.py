"""Chat approvals kept current while messages stream in.

Each micro-batch is a run that stores its messages and settles the senders it heard from anew,
from the last confirm or cancel before their first new message on: nothing earlier can change.
Messages may come late. A replayed batch is the same run again, so the stream can stop anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import chat as Ch
from tillroll.session import store_root
from tillroll.sources.run_store import Attempt, RunStore
from tillroll.sources.tables import BATCH_BYTES, SCHEMAS, spread

RESULT = ["sender", "batch_start", "first_photo", "photos", "status", "resolved_at"]


def _resolved(attempt: Attempt, messages: DataFrame) -> DataFrame:
    messages = attempt.write("segments", Ch.with_segments(messages))
    return Ch.resolve_approvals(messages, attempt.write("photo_batches", Ch.batch_submissions(messages))).select(RESULT)


def settle_messages(spark: SparkSession, store: str, run: str, messages: DataFrame) -> None:
    """Take in raw ``messages`` as ``run`` and write the approval batches that they open, change or end.

    A batch that is no more, because a late photo starts it earlier, is written as ``withdrawn``.
    """
    runs = RunStore(spark, store)
    with runs.run(run) as attempt:
        known, settled = runs.read("messages", before=run), runs.read("approvals", before=run)
        new = Ch.classify_messages(Ch.read_messages(messages))
        if known is not None:
            new = new.join(known.select("msg_seq"), "msg_seq", "left_anti")
        new = attempt.write("messages", new)
        place = F.struct("received_at", "msg_seq")
        since = new.groupBy("sender").agg(F.min(place).alias("_first"))
        if known is None:
            attempt.write("approvals", _resolved(attempt, new))
            return
        heard = known.drop("run").join(since, "sender")
        closed = heard.where(F.col("kind").isin("confirm", "cancel") & (place < F.col("_first"))).groupBy("sender").agg(F.max(place).alias("_closed"))
        since = attempt.write("unsettled_since", since.join(closed, "sender", "left").select("sender", "_closed"))
        unsettled = lambda df, at: df.join(since, "sender").where(F.col("_closed").isNull() | (at > F.col("_closed"))).drop("_closed")
        tail = attempt.write("unsettled_messages", unsettled(known.drop("run"), place).unionByName(new))
        result = attempt.write("results", _resolved(attempt, tail))
        gone = unsettled(settled.select("sender", "batch_start", "first_photo").distinct(), F.struct(
            F.col("batch_start").alias("received_at"), F.col("first_photo").alias("msg_seq"))).join(result.select("first_photo"), "first_photo", "left_anti").select(
            "sender", "batch_start", "first_photo", F.lit(0).cast("bigint").alias("photos"), F.lit("withdrawn").alias("status"),
            F.lit(None).cast("timestamp_ntz").alias("resolved_at"))
        attempt.write("approvals", result.unionByName(gone))


def current_approvals(runs: RunStore) -> DataFrame:
    """The approval batches after all runs: what the last run that settled a batch says."""
    last = runs.read("approvals").groupBy("first_photo").agg(F.max_by(F.struct(*RESULT), F.col("run")).alias("last"))
    return last.select("last.*").where("status != 'withdrawn'")


def run_stream(spark: SparkSession, root: str, store: str, chat: str = "chat", bytes_per_batch: int = BATCH_BYTES) -> None:
    """Take in all messages landed so far and stop; safe to call again. A micro-batch takes files of ``bytes_per_batch``, one at least."""
    landed = (
        spark.readStream.schema(SCHEMAS["chat_messages"]).option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{root.rstrip('/')}/{chat}_messages*.parquet")
    )
    query = (
        landed.writeStream.foreachBatch(lambda batch, batch_id: settle_messages(spark, store, f"batch-{batch_id:010d}", spread(batch)))
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def approvals_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The approval batches after streaming the chat of a folder into ``store``."""
    target = store or store_root(spark, "approvals")
    run_stream(spark, root, target)
    return current_approvals(RunStore(spark, target)).drop("first_photo")
