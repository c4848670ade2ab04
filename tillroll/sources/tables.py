"""Typed scans of the landed back-office tables.

Every table is read with a declared schema, so a folder of Parquet files never has
its types inferred, and Catalyst can prune columns and push filters into the scan.
Timestamps are ``timestamp_ntz`` holding UTC wall-clock time, money is
``decimal(18,2)`` and quantities ``decimal(18,3)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)
TS = T.TimestampNTZType()

# What a stream takes at once. Each micro-batch is a run with a cost of its own and looks at all
# earlier ones, so their number must follow the amount of data, not how many files it landed in.
BATCH_BYTES = 1 << 30


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pos_feed": _schema(
        ("feed_row", T.LongType()), ("fetch_id", T.LongType()), ("fetched_at", TS),
        ("position", T.IntegerType()), ("payload", T.StringType()),
    ),
    "chat_messages": _schema(
        ("msg_seq", T.LongType()), ("sender", T.StringType()), ("received_at", TS),
        ("body", T.StringType()), ("num_media", T.StringType()),
        ("media_urls", T.ArrayType(T.StringType())),
    ),
    "document_files": _schema(
        ("doc_id", T.LongType()), ("folder", T.StringType()), ("file_name", T.StringType()),
        ("modified_at", TS), ("length", T.LongType()), ("declared_type", T.StringType()),
        ("content", T.BinaryType()),
    ),
    "extractor_replies": _schema(
        ("reply_id", T.LongType()), ("doc_id", T.LongType()), ("msg_seq", T.LongType()),
        ("media_index", T.IntegerType()), ("requested", T.StringType()), ("attempt", T.IntegerType()),
        ("replied_at", TS), ("reply", T.StringType()),
    ),
    "supplier_deliveries": _schema(
        ("delivery_id", T.LongType()), ("supplier_name", T.StringType()), ("delivery_date", T.DateType()),
        ("amount", MONEY), ("description", T.StringType()), ("paid", T.BooleanType()), ("created_at", TS),
    ),
    "delivery_lines": _schema(
        ("line_id", T.LongType()), ("delivery_id", T.LongType()), ("description", T.StringType()),
        ("quantity", QTY), ("unit", T.StringType()), ("unit_price", MONEY), ("subtotal", MONEY),
    ),
    "supplier_returns": _schema(
        ("return_id", T.LongType()), ("supplier_name", T.StringType()), ("return_date", T.DateType()),
        ("amount", MONEY), ("description", T.StringType()), ("invoice_number", T.StringType()),
        ("created_at", TS),
    ),
    "booked_invoices": _schema(
        ("booking_id", T.LongType()), ("kind", T.StringType()), ("supplier_name", T.StringType()),
        ("invoice_date", T.DateType()), ("amount", MONEY), ("invoice_number", T.StringType()),
    ),
    "capital_advances": _schema(
        ("advance_id", T.LongType()), ("supplier_name", T.StringType()), ("amount", MONEY),
        ("note", T.StringType()), ("advance_date", T.DateType()),
    ),
    "staff_changes": _schema(
        ("change_seq", T.LongType()), ("name", T.StringType()), ("role", T.StringType()),
        ("monthly_salary", MONEY), ("start_date", T.DateType()), ("active", T.BooleanType()),
        ("changed_at", TS),
    ),
    "expense_changes": _schema(
        ("change_seq", T.LongType()), ("category", T.StringType()), ("description", T.StringType()),
        ("amount", MONEY), ("month", T.DateType()), ("via", T.StringType()), ("entered_at", TS),
    ),
    "stock_items": _schema(
        ("item_id", T.LongType()), ("name", T.StringType()), ("unit", T.StringType()),
        ("quantity", QTY), ("reorder_threshold", QTY), ("updated_at", TS),
    ),
    "stock_adjustments": _schema(
        ("adj_id", T.LongType()), ("item_id", T.LongType()), ("movement_type", T.StringType()),
        ("quantity", QTY), ("note", T.StringType()), ("created_at", TS),
    ),
}


SCHEMAS["branch_messages"] = SCHEMAS["chat_messages"]
SCHEMAS["branch_replies"] = SCHEMAS["extractor_replies"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def save_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to its own new folder under ``folder`` and read it back; nothing is overwritten."""
    saved = {}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
        saved[name] = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return saved


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows over as many tasks as the setting ``tillroll.scan.partitions`` says, if it is set.

    A landed file with a single row group is read by one task, which then does all the
    parsing that follows. Sessions that read such files set the number of tasks; tables
    of many files need no setting and are parsed where they are read.
    """
    tasks = df.sparkSession.conf.get("tillroll.scan.partitions", None)
    return df.repartition(int(tasks)) if tasks else df
