"""A WARC writer that deduplicates payloads, and a reader that can split archives at any byte offset.

Each read task gets a byte range. It scans for the gzip magic number, validates each candidate by decoding it as a
record, and emits the records that start inside its range. Tasks open archives through Arrow, so the files must be
on a mounted file system, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import SLICE_BYTES, slice_by_bytes
from tillhouse.llm.corpus import id_order, read_table, text_or_empty, workspace
from tillhouse.llm.warc_records import Archive, Record, encode, http_headers_and_payload
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import estimated_bytes, shuffle_partitions
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize

DAMAGED = "damaged"
SPLIT_BYTES_RANGE = (1 << 18, 1 << 26)

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write pages (page_id, url, html) to a new folder, one WARC file per task, and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a
    response and the rest as revisits of it. Null ids sort last, ties are broken by url, and duplicate rows produce
    duplicate records. Null html is treated as empty, a missing url becomes about:blank, and other columns are
    ignored. The page id is stored in the Page-ID header. A file becomes visible only once complete, and a retried
    task overwrites its own output.
    """
    location = Location(pages.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    content = text_or_empty("html").cast("binary")
    page = F.struct(
        id_order("page_id").alias("order"), "page_id", text_or_empty("url").alias("url")
    )
    hashed_df = pages.select(
        page.alias("page"),
        content.alias("payload"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )

    with workspace(pages.sparkSession) as scratch:
        digests = scratch.save(
            hashed_df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        originals = digests.groupBy("digest").agg(
            F.min("page").alias("original"), F.count("*").alias("copies")
        )
        joined_df = lookup_join(
            hashed_df,
            scratch.save(originals.where("copies > 1").drop("copies")),
            "digest",
            skew_of=digests,
        )
        task_counts = joined_df.mapInArrow(
            partial(_write_warc_file, location.absolute(), date), "records long"
        )
        record_count = task_counts.agg(F.sum("records")).first()[0] or 0
    (location / "_SUCCESS").touch()
    return record_count


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the `.warc.gz` files under `path`, in splits of `split_bytes` regardless of file size.

    Columns are path, offset, length, record_type, record_id, url, headers (lowercase names), http_headers
    (as sent; null for non-HTTP records) and payload (dechunked, with its content encoding preserved).
    Corrupt bytes produce a row of type `damaged`, and reading resumes after them. An archive compressed as a whole
    rather than per record is also reported as `damaged`. Empty files and folders produce no rows.
    The default split size gives each task a few splits, clamped to `SPLIT_BYTES_RANGE`.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    n_partitions, (min_bytes, max_bytes) = shuffle_partitions(spark), SPLIT_BYTES_RANGE
    split_bytes = split_bytes or min(
        max(estimated_bytes(files) // (4 * n_partitions), min_bytes), max_bytes
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.select("path", "length", F.explode(starts).alias("start"))
    partitioned_splits = splits.repartition(n_partitions, "path", "start")
    return partitioned_splits.mapInArrow(
        partial(_read_ranges, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the referenced record, and add that record's headers as `original_headers`.

    These are null if the referenced record is missing. `records` is scanned more than once, so materialize it first.
    """
    refers_to = F.when(F.col("record_type") == "revisit", _get_header("warc-refers-to"))
    referenced_ids = records.select(refers_to.alias("record_id")).distinct()
    original = F.first(F.struct("headers", *columns)).alias("original")
    originals = (
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("source"))
        .agg(original)
    )
    joined_df = lookup_join(
        records.withColumn("source", F.coalesce(refers_to, "record_id")),
        materialize(originals),
        "source",
    )
    resolved_cols = {
        c: F.when(refers_to.isNull(), F.col(c)).otherwise(F.col("original")[c])
        for c in columns
    }
    original_headers = F.when(refers_to.isNotNull(), F.col("original.headers")).alias(
        "original_headers"
    )
    return joined_df.withColumns(resolved_cols).select(
        *records.columns, original_headers
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's payload size and digest, with revisits resolved."""
    with workspace(spark) as scratch:
        folder = (scratch / "archives").path
        write_warc(read_table(spark, data_dir, "pages"), folder)
        payload_stats = {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
        id_headers = F.map_filter(
            "headers", lambda name, _: name.isin("page-id", "warc-refers-to")
        ).alias("headers")
        index = (
            read_warc(spark, folder)
            .withColumns(payload_stats)
            .select("record_type", "record_id", id_headers, *payload_stats)
        )
        return materialize(
            resolve_revisits(scratch.save(index), *payload_stats).select(
                _get_header("page-id").cast("long").alias("page_id"),
                *payload_stats,
                "record_type",
                _get_header("page-id", "original_headers")
                .cast("long")
                .alias("refers_to"),
            )
        )


def _get_header(name: str, headers_col: str = "headers") -> Column:
    return F.try_element_at(headers_col, F.lit(name))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Spark path to an Arrow file system and path."""
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _encode_warc_record(row: dict, date: str) -> bytes:
    def build_record_id(page: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], row['digest'], date))).urn}>"

    def build_target_uri(page: dict) -> str:
        return quote(page["url"], safe=punctuation) or "about:blank"

    page, original = row["page"], row["original"]
    is_revisit = original not in (None, page)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{b32encode(row['digest']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode(
        headers,
        _HTTP_HEADERS % len(row["payload"]) + (b"" if is_revisit else row["payload"]),
    )


def _write_warc_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for part in slice_by_bytes(batch["payload"])
        for row in batch[part].to_pylist()
    )
    first_row = next(rows, None)
    if first_row is None:
        return
    file_system, folder = _resolve_filesystem(folder)
    file_system.create_dir(folder)
    temp_path = f"{folder}/_attempt-{uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        for row in chain([first_row], rows):
            file.write(_encode_warc_record(row, date))
            record_count += 1
    file_system.move(
        temp_path, f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def _record_to_row(path: str, record: Record) -> dict:
    http_headers, payload = http_headers_and_payload(record)
    return {
        "path": path,
        "offset": record.start,
        "length": record.end - record.start,
        "record_type": record.headers.get("warc-type", DAMAGED),
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _read_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = _resolve_filesystem(split["path"])
        with file_system.open_input_file(path) as file:
            for record in Archive(file, split["length"]).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(_record_to_row(split["path"], record))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= 8 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
