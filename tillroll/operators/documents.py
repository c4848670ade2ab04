"""Landed documents: picking images, reading them, routing by label and filing under free names."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import jsonv
from tillroll.functions.text import strip, title_case

IMAGE_TYPES = ["image/png", "image/webp", "image/gif", "image/jpeg"]
# Characters that cannot appear in a folder name.
UNSAFE_FOLDER_CHARS = '/\\:*?"<>|'


def read_documents(files: DataFrame, folder_pattern: str = r"^inbox/\d{4}$") -> DataFrame:
    """Image files sitting directly in an inbox folder, with a media type.

    A declared image type is kept; image/jpg, unknown, empty or missing types on a
    .jpg/.jpeg file become image/jpeg; otherwise the extension decides.
    """
    ext = F.lower(F.regexp_extract("file_name", r"\.([^.]+)$", 1))
    declared = F.col("declared_type")
    media = (
        F.when(declared.isin(IMAGE_TYPES), declared)
        .when(ext.isin("jpg", "jpeg"), F.lit("image/jpeg"))
        .when(ext == "png", F.lit("image/png"))
        .otherwise(F.lit("image/webp"))
    )
    return files.where(F.col("folder").rlike(folder_pattern) & ext.isin("jpg", "jpeg", "png", "webp")).withColumn(
        "media_type", media)


def alias_key(name: Column) -> Column:
    """Lookup key of a supplier name: stripped, lower-cased, trailing dots removed."""
    return F.regexp_replace(F.lower(strip(name)), r"\.+$", "")


def canonicalize_suppliers(df: DataFrame, aliases: DataFrame, column: str = "supplier_name") -> DataFrame:
    """Add ``canonical``: the alias target of the name's key, else the stripped name.

    ``aliases`` has ``alias`` (a lower-cased key) and ``canonical``.
    """
    a = aliases.select(F.col("alias").alias("_k"), F.col("canonical").alias("_c")).dropDuplicates(["_k"])
    return df.withColumn("_k", alias_key(F.col(column))).join(a, "_k", "left").withColumn(
        "canonical", F.coalesce(F.col("_c"), strip(F.col(column)))).drop("_k", "_c")


def aliases_from_names(names: DataFrame, column: str = "supplier_name") -> DataFrame:
    """Aliases where each name's key maps to the key title-cased."""
    k = alias_key(F.col(column))
    return names.select(k.alias("alias"), title_case(k).alias("canonical")).where(F.col("alias") != "").distinct()


def folder_name(name: Column) -> Column:
    """The stripped name without unsafe characters and with single spaces; ``Unknown Supplier`` if empty."""
    cleaned = F.regexp_replace(F.translate(strip(name), UNSAFE_FOLDER_CHARS, ""), " {2,}", " ")
    cleaned = strip(cleaned)
    return F.when(cleaned == "", F.lit("Unknown Supplier")).otherwise(cleaned)


def route_labels(labels: DataFrame) -> DataFrame:
    """Route parsed label replies: error, unknown, statement, return or supplier, with a folder."""
    v = F.col("v")
    name = jsonv.as_text(v, "$.supplier_name")
    doc_type = F.lower(F.coalesce(jsonv.as_text(v, "$.doc_type"), F.lit("")))
    is_return = F.coalesce(jsonv.as_bool(v, "$.is_return"), F.lit(False))
    route = (
        F.when(F.col("outcome") != "label", "error")
        .when(name.isNull() | (strip(name) == ""), "unknown")
        .when(doc_type == "statement", "statement")
        .when(is_return | (doc_type == "return"), "return")
        .otherwise("supplier")
    )
    return labels.withColumn("route", route).withColumn(
        "folder", F.when(F.col("route").isin("supplier", "return"), folder_name(name)))


def merge_retried(first: DataFrame, retried: DataFrame) -> DataFrame:
    """Replace first-pass error rows by their retried result; count rows that gained a supplier."""
    r = retried.select("doc_id", F.col("route").alias("_r_route"), F.col("folder").alias("_r_folder"))
    was_error = F.col("route") == "error"
    return first.join(r, "doc_id", "left").select(
        "doc_id",
        F.when(was_error, F.coalesce("_r_route", "route")).otherwise(F.col("route")).alias("route"),
        F.when(was_error, F.col("_r_folder")).otherwise(F.col("folder")).alias("folder"),
        (was_error & F.coalesce(F.col("_r_route").isin("supplier", "return", "statement"), F.lit(False)))
        .alias("recovered"),
    )


def routing_summary(routed: DataFrame) -> DataFrame:
    return routed.groupBy("route", "folder").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("recovered").alias("recovered"))


def _name_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names files that come sorted by ``place``, ``shared`` and ``doc_id``; keeps only one group's state."""
    group, taken, following = None, set(), {}
    for batch in batches:
        names = []
        for place, shared, name, stem, ext in zip(*(batch[c] for c in ("place", "shared", "file_name", "stem", "ext")), strict=True):
            if (place, shared) != group:
                group, taken, following = (place, shared), set(), {}
            free = name
            if name in taken:
                n = following.get(name, 1)
                while (free := f"{stem}_{n}{ext}") in taken:
                    n += 1
                following[name] = n + 1
            taken.add(free)
            names.append(free)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "final_name": names})


def unique_names(filed: DataFrame) -> DataFrame:
    """``final_name``: the file name, or ``stem_N.ext`` with the smallest free N, per (route, folder).

    Files are named in doc_id order. Numbers are only ever added to a name that occurs
    twice, so a file can lose its name only if that name, or the name without some of its
    trailing ``_N``, is repeated in the folder. All other files keep theirs without being
    compared; the rest are grouped by that repeated name and named in one sorted pass.
    """
    parts = r"(?s)^(.*?)((?:_[1-9][0-9]*)*)$"
    place = F.to_json(F.struct("route", "folder"))
    stem, ext = (F.regexp_extract("file_name", r"(?s)^(.*?)(\.[^.]*)?$", k) for k in (1, 2))
    files = filed.select("doc_id", "route", "folder", "file_name", place.alias("place"), stem.alias("stem"), ext.alias("ext"))
    numbers = F.split(F.regexp_extract("stem", parts, 2), "_")
    shorter = F.transform(F.sequence(F.lit(1), F.size(numbers)), lambda k: F.concat(
        F.regexp_extract("stem", parts, 1), F.array_join(F.slice(numbers, 1, k), "_"), "ext"))
    repeated = files.groupBy("place", F.col("file_name").alias("shared")).count().filter("count > 1").drop("count")
    contested = (
        files.select("doc_id", "place", "file_name", "stem", "ext", F.posexplode(shorter).alias("depth", "shared"))
        .join(repeated, ["place", "shared"])
        .groupBy("doc_id", "place", "file_name", "stem", "ext").agg(F.min_by("shared", "depth").alias("shared"))
    )
    renamed = contested.repartition("place", "shared").sortWithinPartitions("place", "shared", "doc_id").mapInPandas(
        _name_files, "doc_id bigint, final_name string")
    return files.join(renamed, "doc_id", "left").select(
        "doc_id", "route", "folder", F.coalesce("final_name", "file_name").alias("final_name"))


READ_RESULT = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])


# Failure messages that mean "try again later" rather than "this document failed".
RETRYABLE_MARKS = ("529", "429", "overloaded", "rate_limit")


def extract_documents(docs: DataFrame, reader: Callable[[bytes, str], str], attempts: int = 3,
                      waits: tuple[float, ...] = (15.0, 30.0), partitions: int | None = None, saved: str | None = None) -> DataFrame:
    """Read each image with ``reader(content, media_type) -> text`` inside the tasks.

    Overload and rate-limit failures are retried after ``waits`` seconds; any other
    failure, or the last retry, becomes an ``error`` row instead of failing the job.
    The documents are spread over ``partitions`` tasks (one reader call at a time per task).

    ``saved`` names a shared folder where every reply is kept as soon as it arrives, under a
    digest of the image. A task that is repeated, a job that is started again and a second
    use of the result then take finished images from there; failures are read again. Each
    reader needs a folder of its own. Without ``saved``, write the result before using it twice.
    """
    marks = RETRYABLE_MARKS

    # These are defined inside the job so executors receive them by value, without this package.
    def read(content: bytes, media: str) -> tuple[int, str | None, str | None]:
        for tries in range(1, attempts + 1):
            try:
                return tries, reader(content, media), None
            except Exception as exc:
                error = str(exc)
                if tries == attempts or not any(m in error for m in marks):
                    return tries, None, error
                time.sleep(waits[min(tries - 1, len(waits) - 1)] if waits else 0)

    def read_once(content: bytes, media: str) -> tuple[int, str | None, str | None]:
        files, base = fs.FileSystem.from_uri(saved)
        digest = hashlib.sha256(f"{media}\n".encode() + content).hexdigest()
        path = f"{base}/{digest[:3]}/{digest}.json"
        if files.get_file_info(path).is_file:
            with files.open_input_stream(path) as stream:
                return *json.loads(stream.read()), None
        tries, reply, error = read(content, media)
        if error is None:
            files.create_dir(f"{base}/{digest[:3]}")
            part = f"{path}.{uuid.uuid4().hex}"
            with files.open_output_stream(part) as stream:
                stream.write(json.dumps([tries, reply]).encode())
            try:
                files.move(part, path)  # a reply appears whole or not at all
            except OSError:
                if not files.get_file_info(path).is_file:  # else another task has saved the same image
                    raise
                files.delete_file(part)
        return tries, reply, error

    def read_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = read_once if saved else read
        for pdf in batches:
            rows = [(doc_id, *((0, None, "no content") if content is None else call(bytes(content), media)))
                    for doc_id, content, media in zip(pdf["doc_id"], pdf["content"], pdf["media_type"], strict=True)]
            yield pd.DataFrame(rows, columns=["doc_id", "attempts", "reply", "error"])

    src = docs.select("doc_id", "content", "media_type")
    if partitions:
        src = src.repartition(partitions, "doc_id")
    return src.mapInPandas(read_batch, READ_RESULT)
