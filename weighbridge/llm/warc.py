"""Read and write web pages as WARC archives. Each archive is streamed by a single task."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weighbridge.llm.warc_format import (
    MAX_RECORD_BYTES,
    WarcError,
    encode_record,
    read_records,
)
from weighbridge.llm.workers import create_output_folder, configure_workers
from weighbridge.operators.joins import broadcast_join_if_small
from weighbridge.storage import Folder, temporary_steps
from weighbridge.task_files import create_file, open_file

MIN_REVISIT_BYTES = 100

WARC_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_BATCH = 4 * 1024**2


def write_warc(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to an empty folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls
    last) is written as a response record, and the others as revisit records that reference it and
    omit the payload. Exact duplicates of that first row are also written as responses.

    A null `html` becomes an empty payload, a null `url` becomes `about:invalid`, and invalid URI
    characters are percent-encoded. Other columns are ignored, and an empty input writes no archive.
    `captured_at` defaults to the current time.
    """
    configure_workers(pages.sparkSession)
    folder_uri = create_output_folder(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    page_id = col("page_id")
    payload = coalesce("html", lit("")).cast("binary")
    page_key = struct(
        page_id.isNull().alias("unnamed"), page_id, xxhash64("url").alias("url_hash")
    )
    hashed_pages = pages.select(
        page_key.alias("page"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    refers_to = when(col("original") != col("page"), _record_id(col("original")))
    with temporary_steps():
        records = broadcast_join_if_small(
            hashed_pages, duplicate_digests, ["digest"], "left"
        ).select(
            _record_id(col("page")).alias("record_id"),
            refers_to.alias("refers_to"),
            "url",
            "digest",
            "payload",
        )
        write_partition = partial(_write_archive, folder_uri=folder_uri, date=date)
        n_records = (
            records.mapInArrow(write_partition, "n_records long")
            .agg(F.sum("n_records"))
            .first()[0]
        )
    folder.mark_finished(n_records=n_records or 0)


def read_warc(
    folder: Folder, *, strict: bool = True, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Recursively read a folder's `*.warc.gz` files into one `WARC_RECORD_SCHEMA` row per record.

    Lengths and digests are verified. If `strict`, a record that is invalid or larger than
    `max_record_bytes` fails the job; otherwise its row has only `file`, `offset` and `error` set.
    A revisit record has a null `payload`, and the digest and size of the payload it references.
    """
    configure_workers(folder.spark)
    files = folder.spark.read.format("binaryFile").load(
        folder.path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    read_partition = partial(
        _read_archives, strict=strict, max_record_bytes=max_record_bytes
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(WARC_RECORD_SCHEMA)
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_warc`, or null for other ids."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _record_id(page_key: Column) -> Column:
    return format_string(
        "<urn:page:%d:%x:%.16s>", page_key["page_id"], page_key["url_hash"], "digest"
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], *, folder_uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    first_batch, n_records = next(batches, None), 0
    if first_batch is None:
        return
    with create_file(
        f"{folder_uri}/{TaskContext.get().partitionId():08d}.warc.gz"
    ) as file:
        for batch in itertools.chain([first_batch], batches):
            file.writelines(_encode_page(page, date) for page in batch.to_pylist())
            n_records += batch.num_rows
    yield pa.record_batch({"n_records": [n_records]})


def _encode_page(page: dict[str, Any], date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:invalid", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not page["refers_to"]:
        return encode_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": page["refers_to"],
    }
    return encode_record(headers | revisit_headers, http_header)


def _read_archives(
    batches: Iterator[pa.RecordBatch], *, strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        with open_file(uri) as file:
            for record in read_records(file, max_record_bytes):
                if strict and "error" in record:
                    raise WarcError(
                        f"{uri}, at byte {record['offset']}: {record['error']}"
                    )
                rows.append({"file": uri, **record})
                n_bytes += len(record.get("payload") or b"") + 512
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, WARC_RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, WARC_RECORD_SCHEMA)
