"""Test WARC archives against reference SQL and gzip, using synthetic pages and corrupt records."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, PAGES, create_df, write_tables
from tests.support import assert_matches_sql, collect_multiset
from weighbridge.llm import queries
from weighbridge.llm.expected_sql import ARCHIVED_PAGES
from weighbridge.llm.warc import read_warc, write_warc
from weighbridge.llm.warc_format import encode_record, read_records
from weighbridge.operators import joins

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 5
INCOMPRESSIBLE = random.Random(0).randbytes(300_000)
BOUNDARY_SIZE_PAYLOADS = ["a" * 99, "a" * 100, "é" * 50]
EDGE_CASE_PAYLOADS = [
    *EDGE_CASE_TEXTS,
    *BOUNDARY_SIZE_PAYLOADS,
    RECORD_LIKE_PAYLOAD,
    INCOMPRESSIBLE.hex(),
]


def record(payload, **fields):
    return encode_record({"WARC-Type": "resource", **fields}, payload)


def make_corrupt_record(old, new):
    return gzip.compress(gzip.decompress(record(b"hello")).replace(old, new))


def test_sample_pages_round_trip(spark, sample_dir):
    assert_matches_sql(
        queries.warc_archives(spark, sample_dir), ARCHIVED_PAGES, sample_dir
    )


@pytest.mark.parametrize("payloads", [[], EDGE_CASE_PAYLOADS], ids=["empty", "odd"])
def test_large_duplicate_payloads_become_revisit_records(
    spark, tmp_path, monkeypatch, payloads
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 3)
    pages = [
        (20 - n, f"http://example.org/{n}", html) for n, html in enumerate(payloads * 3)
    ]
    data_dir = write_tables(tmp_path, pages=pages)
    assert_matches_sql(queries.warc_archives(spark, data_dir), ARCHIVED_PAGES, data_dir)


def test_edge_case_rows_produce_well_formed_archives(spark, folder, tmp_path):
    html = RECORD_LIKE_PAYLOAD
    url = "http://example.org/é ?\r\nWARC-Type: x"
    pages = [(2, None, html), (2, None, html), (None, url, html), (None, None, None)]
    write_warc(create_df(spark, pages, PAGES), folder / "my crawl")

    assert collect_multiset(
        read_warc(folder), "record_type", "url", "payload_bytes", "payload"
    ) == {
        ("response", "about:invalid", len(html), html.encode()): 2,
        (
            "revisit",
            "http://example.org/%C3%A9%20?%0D%0AWARC-Type:%20x",
            len(html),
            None,
        ): 1,
        ("response", "about:invalid", 0, b""): 1,
    }
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    ]
    assert sum(content.count(b"WARC/1.1\r\nWARC-Type: ") for content in contents) == 4


def test_reads_record_from_third_party_writer():
    block = b"HTTP/1.0 404 Not Found\r\ncontent-type: text/plain\r\n\r\ngone"
    digest = base64.b32encode(hashlib.sha1(b"gone").digest())
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response"
        b"\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Length: %d\r\n\r\n"
        % (digest, len(block))
    )
    (parsed_record,) = read_records(
        io.BytesIO(gzip.compress(header + block + b"\r\n\r\n"))
    )
    assert (parsed_record["http_status"], parsed_record["content_type"]) == (
        404,
        "text/plain",
    )
    assert parsed_record["payload"] == b"gone"


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (make_corrupt_record(b"hello", b"jello"), "block-digest"),
        (make_corrupt_record(b"Length: 5", b"Length: 4"), "Content-Length says"),
        (make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (record(b"hello", **{"WARC-Payload-Digest": "sha1:AAAA"}), "payload-digest"),
        (record(b"hello")[:-6] + b"??????", "check"),
        (b"no gzip at all", "header"),
        (record(bytes(600_000)), "larger"),
    ],
    ids=["block", "length", "version", "payload", "checksum", "garbage", "bomb"],
)
def test_reader_continues_after_corrupt_record(damaged, complaint):
    prefix = record(INCOMPRESSIBLE)
    first, corrupt, last = read_records(
        io.BytesIO(prefix + damaged + record(b"after")), 500_000
    )
    assert (first["payload"], last["payload"]) == (INCOMPRESSIBLE, b"after")
    assert (corrupt["offset"], last["offset"]) == (len(prefix), len(prefix + damaged))
    assert complaint in corrupt["error"]


def test_truncated_archive_raises_in_strict_mode_and_is_reported_otherwise(
    folder, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(record(b"whole") + record(b"half")[:-20])
    assert collect_multiset(read_warc(folder, strict=False), "payload", "error") == {
        (b"whole", None): 1,
        (None, "The archive ends inside a record."): 1,
    }
    with pytest.raises(Exception, match="ends inside"):
        read_warc(folder).collect()
