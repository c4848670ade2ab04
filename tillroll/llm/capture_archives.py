"""Web archives (WARC 1.1) and their merged capture index.

Pages become WARC records in gzipped text files of bounded size. A record is its headers, its
block and two line ends, so Spark's text writer with that line end writes valid
archives straight to the shared store. Identical payloads are stored once: the capture
with the smallest id is a ``response``, later copies are ``revisit`` records that refer
to it.

Each archive yields one run of index entries, sorted by URL key and capture time. The
runs are cut at common bounds, so that one hot URL may span several ranges, and a loser
tree merges the pieces of each range into the ordered capture history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, table
from tillroll.session import store_root

LINE = "\r\n"
END = LINE + LINE
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = ("url_key string, captured_at string, record_id long, url string, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long, archive string, offset long, length long")


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(captures: DataFrame, path: str, min_revisit_bytes: int = 0, archive_bytes: int = 32 << 20) -> None:
    """Write ``captures`` (record_id, url, captured_at, payload) as WARC files under ``path``.

    ``record_id`` must be unique; a null payload is empty, a null URL is written as an empty
    one and line ends in URLs are dropped. Captures with equal payloads of at least
    ``min_revisit_bytes`` bytes share one response. Archives hold about ``archive_bytes``
    each, so that one archive fits in a task's memory.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    sized = stored(captures.select("record_id", base32_sha1(payload).alias("digest"),
                                   F.octet_length(payload).cast("long").alias("size")), "payload-digests")
    first = stored(sized.filter(F.col("size") >= min_revisit_bytes).groupBy("digest", "size").agg(
        F.min("record_id").alias("response_id")), "payload-responses")
    total = sized.agg(F.sum("size")).first()[0] or 0
    archives = max(1, -(-total // archive_bytes))

    decided = sized.join(first, ["digest", "size"], "left")
    rows = captures.withColumn("payload", payload).repartition(archives, "record_id").join(decided, "record_id")
    revisit = F.col("response_id") < F.col("record_id")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = [
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.col("record_id").cast("string"), F.lit(">"))),
        ("WARC-Date", F.coalesce(time, F.lit("1970-01-01T00:00:00Z"))),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit(""))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        ("WARC-Refers-To", F.when(revisit, F.concat(
            F.lit("<urn:capture:"), F.col("response_id").cast("string"), F.lit(">")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    record = F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path, compression="gzip")


def url_key(url: str) -> str:
    """The sort key of a URL: host labels reversed, no scheme or ``www``, lower case."""
    host, slash, rest = re.sub(r"^[a-z][a-z0-9+.-]*://(www\.)?", "", url.lower()).partition("/")
    return ",".join(reversed(host.split("."))) + ")" + slash + rest


def read_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of one unpacked archive, as index entries, framed by their stated lengths."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in content[at:body - 4].decode().split(LINE)[1:])
        end = body + int(head["Content-Length"])
        start = content.index(b"\r\n\r\n", body) + 4
        number = lambda name: int(head[name].strip("<>").rpartition(":")[2])
        if head["WARC-Type"] == "revisit":
            size = int(re.search(rb"Content-Length: (\d+)", content[body:start])[1])
            digest, refers = head["WARC-Payload-Digest"].removeprefix("sha1:"), number("WARC-Refers-To")
        else:
            payload = memoryview(content)[start:end]
            size, digest, refers = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
        url = head["WARC-Target-URI"]
        yield (url_key(url), head["WARC-Date"], number("WARC-Record-ID"), url, size, digest, head["WARC-Type"],
               refers, archive, at, end + 4 - at)
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives under ``path``, one sorted run per archive."""
    names = [part.split()[0] for part in ENTRY.split(", ")]

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, content in zip(frame["path"], frame["content"], strict=True):
                yield pd.DataFrame(sorted(read_records(archive, gzip.decompress(content))), columns=names).astype({"refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content").mapInPandas(runs, ENTRY)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match."""
    count = len(runs)
    if not count:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(it, None) for it in iterators]
    beats = lambda a, b: heads[a] is not None and (heads[b] is None or heads[a] <= heads[b])
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if beats(left, right) else (right, left)
    winner = winners[1] if count > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(entries: DataFrame, per_range: int = 200_000) -> DataFrame:
    """Capture histories: all entries ordered by URL key, capture time and record id.

    Ranges are numbered in order by ``range``; within a range, ``position`` counts up.
    ``entries`` must be readable more than once at the same cost, such as a written table.
    """
    ranges = max(1, -(-entries.count() // per_range))
    names = entries.columns
    order = ["url_key", "captured_at", "record_id"]

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for frame in frames:
            number = frame["range"].iloc[0] if len(frame) else 0
            for archive, piece in frame.drop(columns="range").groupby("archive", sort=False):
                runs.setdefault(archive, []).extend(piece.itertuples(index=False, name=None))
        # rows of a run may arrive in several pieces; sorting a run that is already sorted is linear
        merged = list(merge_runs([sorted(run, key=lambda row: row[:3]) for run in runs.values()]))
        for at in range(0, len(merged), 20_000):
            piece = pd.DataFrame(merged[at:at + 20_000], columns=names).astype({"refers_to": "Int64"})
            yield piece.assign(range=number, position=range(at, at + len(piece)))

    return entries.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()).mapInPandas(
        merge, f"{ENTRY}, range int, position long")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and return the merged capture index.

    Pages carry no capture time, so they count as captured one second apart in id order,
    starting anew after every 2**32 ids. Any 64-bit id will do.
    """
    pages = table(spark, folder, "pages")
    path = store_root(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 32))).alias("captured_at"),
                                F.col("html").alias("payload")), path)
    index = merge_index(stored(read_archives(spark, path), "capture-runs"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    index = index.withColumnRenamed("record_id", "page_id")
    return index.select(*first, *[name for name in index.columns if name not in first])
