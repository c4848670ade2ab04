"""Document jobs over a table folder: picking, reading, routing and filing."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import documents as D
from tillroll.operators import invoices as Inv
from tillroll.session import store_root
from tillroll.sources.tables import read_table


def _label_attempts(spark: SparkSession, root: str) -> DataFrame:
    replies = read_table(spark, root, "extractor_replies").where(
        (F.col("requested") == "label") & F.col("doc_id").isNotNull())
    return Inv.parse_extractions(replies)


def _pick(parsed: DataFrame, latest: bool) -> DataFrame:
    pick = F.max_by if latest else F.min_by
    cols = [c for c in parsed.columns if c != "doc_id"]
    return parsed.groupBy("doc_id").agg(pick(F.struct(*cols), F.col("attempt")).alias("r")).select("doc_id", "r.*")


def routed(spark: SparkSession, root: str, latest: bool = True) -> DataFrame:
    return D.route_labels(_pick(_label_attempts(spark, root), latest))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.read_documents(read_table(spark, root, "document_files")).select(
        "doc_id", "folder", "file_name", "media_type")


def canonicalize_suppliers(spark: SparkSession, root: str) -> DataFrame:
    aliases = D.aliases_from_names(read_table(spark, root, "supplier_returns"))
    return D.canonicalize_suppliers(read_table(spark, root, "supplier_deliveries"), aliases).select(
        "delivery_id", "canonical")


def route_documents(spark: SparkSession, root: str) -> DataFrame:
    return routed(spark, root).select("doc_id", "route", "folder")


FILES_PER_FOLDER = 16


def _file(spark: SparkSession, root: str, documents: DataFrame, target: str) -> DataFrame:
    """Write ``documents`` with free names and their content by route and folder; large folders get several files."""
    files = read_table(spark, root, "document_files")
    names = D.unique_names(documents.join(files.select("doc_id", "file_name"), "doc_id")).select("doc_id", "final_name")
    filed = documents.join(names, "doc_id").join(files.select("doc_id", "content"), "doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(FILES_PER_FOLDER))
    filed.repartition("route", "folder", part).write.partitionBy("route", "folder").parquet(target)
    return spark.read.schema(filed.schema).parquet(target).drop("content")


def unique_document_names(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Files every labelled document under its route and folder, by its latest reading."""
    latest = routed(spark, root).select("doc_id", "route", "folder")
    return _file(spark, root, latest, out or store_root(spark, "named-documents")).select("doc_id", "route", "folder", "final_name")


def merge_retried_documents(spark: SparkSession, root: str) -> DataFrame:
    merged = D.merge_retried(routed(spark, root, latest=False), routed(spark, root, latest=True))
    return merged.select("doc_id", "route", "recovered")


def routing_summary(spark: SparkSession, root: str) -> DataFrame:
    merged = D.merge_retried(routed(spark, root, latest=False), routed(spark, root, latest=True))
    folders = routed(spark, root).select("doc_id", F.col("folder").alias("_folder"))
    out = merged.join(folders, "doc_id", "left").withColumn(
        "folder", F.when(F.col("route").isin("supplier", "return"), F.col("_folder")))
    return D.routing_summary(out)


def organize_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """File every labelled document under its route and folder with a free name.

    Writes the filed documents (content included) partitioned by route and folder to
    ``out`` (a fresh folder under the session's shared folder by default) and returns
    the written table without its content. Inputs are never modified.
    """
    merged = D.merge_retried(routed(spark, root, latest=False), routed(spark, root, latest=True))
    return _file(spark, root, merged, out or store_root(spark, "filed-documents"))


def checksum_reader():
    """A reader that describes a file by its size and digest, for dry runs of the reading job."""
    def read(content: bytes, media_type: str) -> str:
        return json.dumps({"media_type": media_type, "bytes": len(content),
                           "sha256": hashlib.sha256(content).hexdigest()})
    return read


def extract_documents(spark: SparkSession, root: str, reader=None, saved: str | None = None) -> DataFrame:
    """One reply or failure for each landed image; name the ``saved`` folder of a run that broke off to go on with it."""
    docs = D.read_documents(read_table(spark, root, "document_files"))
    return D.extract_documents(docs, reader or checksum_reader(), partitions=spark.sparkContext.defaultParallelism,
                               saved=saved or store_root(spark, "document-replies"))
