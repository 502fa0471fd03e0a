"""Deterministic, sharded WARC archives with revisit records, and their reader.

Pages are cut into ranges of their ids and sorted, so the same pages give the
same files.  Tasks write files under temporary names and return a manifest
row for each; only the rows of successful attempts are kept.  A second job
renames those files, and the manifest table, written last, makes the archive
complete.  The reader opens only files that the manifest lists.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.common import written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "name string, temporary string, bytes long, records long"


def _record(kind: str, number: str, url: str | None, digest: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record of a page; revisits hold the HTTP header but no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if kind == "response" else b""
    target = re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or f"urn:page:{number}")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{number}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def store_settings(spark: SparkSession) -> dict[str, str]:
    """Endpoint and region of S3 storage, as set for Spark's own access to ``s3a:`` paths."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {"endpoint_override": conf.get("fs.s3a.endpoint"), "region": conf.get("fs.s3a.endpoint.region")}
    return {name: value for name, value in found.items() if value}


def open_store(path: str, settings: dict[str, str]) -> tuple[fs.FileSystem, str]:
    """Return the file system that holds ``path``, and the path inside it.

    ``s3a:`` and ``s3n:`` paths, as Spark writes them, are opened like ``s3:``
    ones, with ``settings`` and the credentials found in the task's environment.
    """
    scheme, _, inside = path.partition("://")
    if scheme in ("s3", "s3a", "s3n"):
        return fs.S3FileSystem(**settings), inside
    return fs.FileSystem.from_uri(path)


def shard_bounds(keys: DataFrame, shard_bytes: int, max_shards: int) -> list[int]:
    """Return the first page ids of all shards but the first, for shards of about equal ``size``.

    Sizes are summed along the ids on executors, from the sums of id ranges;
    only the bounds, fewer than ``max_shards``, reach the Spark driver.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    shards = min(max_shards, -(-total // shard_bytes))
    if shards <= 1:
        return []
    ids = keys.where("page_id is not null").groupBy("page_id").agg(F.sum("size").alias("size"))
    ids = written(ids.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "page-sizes")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ids.groupBy("part").agg(F.sum("size").alias("of_part"))
    starts = parts.select("part", F.coalesce(F.sum("of_part").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("part").orderBy("page_id").rowsBetween(Window.unboundedPreceding, 0)
    before = ids.withColumn("before", F.sum("size").over(inside) - F.col("size")).join(starts, "part")
    shard = F.floor((F.col("start") + F.col("before")) / F.lit(total / shards))
    firsts = before.groupBy(shard.alias("shard")).agg(F.min("page_id").alias("first")).where("shard > 0")
    return sorted(r.first for r in firsts.select("first").collect())


def write_archive(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, shard_bytes: int = 32 << 20, file_bytes: int = 16 << 20,
    date: str = "2000-01-01T00:00:00Z", level: int = 4, max_shards: int = 50_000,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of every row under the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest id is a response record and the others revisit it.  Rows that
    repeat the largest id revisit its first row.  A null html is an empty
    payload; rows without an id are archived under the id ``none``, and
    without any id among equal payloads all are responses.  A shard holds about
    ``shard_bytes`` of payload, or more once there would be over ``max_shards``,
    and a file ends once it reaches ``file_bytes`` compressed.  Returns the
    manifest.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    keys = written(rows.select("page_id", "digest", F.length("payload").alias("size")), "payload-digests")
    last = keys.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    last = written(last.where("n > 1 and refers_to is not null").select("digest", "refers_to"), "repeated-payloads")
    notes = keys.join(last, "digest").select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    bounds = np.array(shard_bounds(keys, shard_bytes, max_shards), np.int64)
    settings = store_settings(pages.sparkSession)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id.fillna(-(2**63)), side="right").astype(np.int32))

    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes).withColumn("shard", shard_of("page_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path, settings)
        out, done = None, []
        note, seen, last_key = None, 0, None
        for batch in batches:
            for page_id, url, payload, digest, refers_to, shard in zip(*(c.to_pylist() for c in batch.columns)):
                if (page_id, digest) != last_key:
                    last_key, note, seen = (page_id, digest), None, 0
                if payload is None:
                    note = refers_to
                    continue
                seen += 1
                target = note if note is not None and (note != page_id or seen > 1) else None
                number = ("none" if page_id is None else str(page_id)) + (f":{seen}" if seen > 1 else "")
                record = _record(
                    "response" if target is None else "revisit", number, url, base64.b32encode(bytes.fromhex(digest)).decode(), payload, target, date
                )
                if out is None:
                    name = f"pages-{shard:05d}-{len(done):05d}.warc.gz"
                    temporary = f"_temporary/{uuid.uuid4().hex}-{name}"
                    store.create_dir(f"{folder}/_temporary")
                    out, size, records = store.open_output_stream(f"{folder}/{temporary}", compression=None), 0, 0
                size += out.write(gzip.compress(record, level, mtime=0))
                records += 1
                if size >= file_bytes:
                    out.close()
                    out, done = None, [*done, (name, temporary, size, records)]
        if out is not None:
            out.close()
            done.append((name, temporary, size, records))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["name", "temporary", "bytes", "records"]) if done else pa.record_batch({"name": pa.array([], pa.string()), "temporary": pa.array([], pa.string()), "bytes": pa.array([], pa.int64()), "records": pa.array([], pa.int64())})

    placed = both.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("page_id", "digest", F.col("payload").isNotNull(), "url")
    files = written(placed.mapInArrow(write, MANIFEST), "archive-files")

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path, settings)
        for batch in batches:
            for name, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if store.get_file_info(f"{folder}/{temporary}").type != fs.FileType.NotFound:  # else an earlier attempt did it
                    store.move(f"{folder}/{temporary}", f"{folder}/{name}")
            yield batch

    files.mapInArrow(commit, MANIFEST).select("name", "bytes", "records").write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.schema("name string, bytes long, records long").parquet(f"{path}/manifest")


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Return one row per record of the archive's files.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` (of the full payload, also for revisits),
    ``refers_to``, and ``payload`` (null for revisits, or if not asked for).
    A response whose payload does not match its digest raises an error.
    """
    manifest = spark.read.schema("name string, bytes long, records long").parquet(f"{path}/manifest")
    settings = store_settings(spark)
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def page(urn: str | None) -> int | None:
        number = urn.strip("<>").split(":")[2] if urn else "none"
        return None if number == "none" else int(number)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path, settings)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    while stream.readline():
                        head = {}
                        while line := stream.readline().strip():
                            key, _, value = line.decode().partition(": ")
                            head[key] = value
                        block = stream.read(int(head["Content-Length"]))
                        stream.read(4)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        response = head["WARC-Type"] == "response"
                        if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} does not match its digest")
                        rows.append((
                            page(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], int(http.rpartition(b": ")[2]), digest,
                            page(head.get("WARC-Refers-To")), payload if response and payloads else None,
                        ))
                        held += len(block) if payloads else 0
                        if len(rows) == 10_000 or held > 16 << 20:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = max(1, manifest.count())
    return manifest.select("name").repartition(files).mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    )
