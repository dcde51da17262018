"""Test WARC archives: lossless round trips, on-disk layout and reading third-party files."""

from __future__ import annotations

import base64
import gzip
import random
from collections import defaultdict
from datetime import UTC, datetime
from hashlib import sha1, sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from rentloom.llm import jobs
from rentloom.llm.warc import chunk_payloads, read_archives, write_archives
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "record_id string, rank bigint, target_uri string, content_type string, captured_at timestamp, payload binary"
# The pages, URLs and record/header injection attempts are synthetic test data.
PAYLOADS = {
    "urn:large": random.Random(1).randbytes(300_000),
    "urn:two-chunks": b"x" * 2000,
    "urn:nested": b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    "urn:empty": b"",
    "urn:null": None,
    **{f"urn:small:{i}": b"s" * 99 for i in range(2)},
    **{f"urn:copy:{i}": b"c" * 100 for i in range(40)},
}
ROWS = [
    *(
        (
            record_id,
            -len(record_id),
            "http://example.test/a b\r\nX: y",
            None,
            None,
            payload,
        )
        for record_id, payload in PAYLOADS.items()
    ),
    *[
        (
            "urn:dated",
            None,
            None,
            "text/html",
            datetime(2024, 3, 10, 10, 30, 5, 999, UTC),
            "é".encode(),
        )
    ]
    * 2,
    (None, 1, None, None, None, b"no id"),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> tuple[str, list]:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "my archives")
    pages_df = with_clashing_columns(spark.createDataFrame(ROWS, SCHEMA))
    return (
        archive_dir,
        write_archives(
            pages_df, chunk_payloads(pages_df, chunk_bytes=1000), archive_dir
        ).collect(),
    )


def test_payloads_round_trip_in_bounded_chunks_with_running_digests(spark, archives):
    payloads, revisit_targets = defaultdict(bytes), {}
    for chunk in (
        read_archives(spark, archives[0], chunk_bytes=4096)
        .orderBy("chunk_no")
        .collect()
    ):
        payloads[chunk.record_id] += chunk.data
        payload_prefix = payloads[chunk.record_id]
        assert len(chunk.data) <= 4096
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            sha256(payload_prefix).hexdigest(),
        )
        if chunk.is_last and chunk.headers["warc-type"] == "revisit":
            revisit_targets[chunk.record_id] = chunk.headers["warc-refers-to"]
    assert revisit_targets == {
        f"urn:copy:{i}": "<urn:copy:10>" for i in range(40) if i != 10
    }
    expected = {
        record_id: b"" if record_id in revisit_targets else payload or b""
        for record_id, payload in PAYLOADS.items()
    }
    assert payloads == {**expected, "urn:dated": "é".encode()}


def test_each_record_is_gzip_member_at_indexed_offset(archives):
    archive_dir, index = archives
    records = {
        entry.record_id: gzip.decompress(
            Path(archive_dir, entry.file).read_bytes()[entry.position :][: entry.size]
        )
        for entry in index
    }
    assert len(records) == len(index) == len(PAYLOADS) + 1
    assert (
        b"WARC-Target-URI: http://example.test/a%20b%0D%0AX:%20y\r\n"
        in records["urn:empty"]
    )
    assert records["urn:dated"].decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:dated>\r\nWARC-Date: 2024-03-10T10:30:05Z\r\n"
        f"WARC-Target-URI: urn:dated\r\nWARC-Payload-Digest: sha256:{sha256('é'.encode()).hexdigest()}\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 65\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: 2\r\n\r\né\r\n\r\n"
    )


def make_third_party_record(body: bytes) -> bytes:
    digest = base64.b32encode(sha1(b"hello").digest())
    return (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:other>\r\nNote: one\r\n two\r\n"
        b"WARC-Payload-Digest: sha1:" + digest + b"\r\nContent-Length: 5\r\n\r\n" + body
    )


def test_reads_uncompressed_file_with_folded_header_and_sha1_digest(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(make_third_party_record(b"hello\r\n\r\n"))
    (chunk,) = read_archives(spark, str(tmp_path)).collect()
    assert (chunk.data, chunk.headers["note"], chunk.http_headers) == (
        b"hello",
        "one two",
        None,
    )


@pytest.mark.parametrize(
    "body, complaint",
    [(b"jello\r\n\r\n", "contradicts its digest"), (b"hel", "cut off")],
)
def test_corrupt_file_raises(spark, tmp_path, body, complaint):
    (tmp_path / "damaged.warc").write_bytes(make_third_party_record(body))
    with pytest.raises(PythonException, match=complaint):
        read_archives(spark, str(tmp_path)).collect()


def test_missing_chunk_raises_and_leaves_no_archive(spark, tmp_path):
    pages_df = spark.createDataFrame(ROWS[:1], SCHEMA)
    with pytest.raises(PythonException, match="missing or altered"):
        write_archives(
            pages_df,
            chunk_payloads(pages_df).filter("chunk_no != 1"),
            str(tmp_path / "archives"),
        )
    assert not list((tmp_path / "archives").glob("archive-*"))


def test_job_resolves_revisit_records_to_original_responses(spark, tmp_path):
    pages = [(10, None, "é" * 50), (9, "", "é" * 50), (-3, "u", None), (4, "u", "")]
    spark.createDataFrame(
        pages, "page_id bigint, url string, html string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    payload_stats = (100, sha256(("é" * 50).encode()).hexdigest())
    empty_stats = (0, sha256().hexdigest())
    expected = [
        (10, *payload_stats, "revisit", 9),
        (9, *payload_stats, "response", None),
    ]
    expected += [(page_id, *empty_stats, "response", None) for page_id in (-3, 4)]
    assert_same_rows(jobs.page_archive_round_trip(spark, str(tmp_path)), expected)


def test_empty_table(spark, tmp_path):
    pages_df = spark.createDataFrame([], SCHEMA)
    archive_dir = str(tmp_path / "archives")
    assert write_archives(pages_df, chunk_payloads(pages_df), archive_dir).count() == 0
    assert read_archives(spark, archive_dir).count() == 0
