"""Read and write WARC 1.1 archives as tables of payload chunks.

A chunk table has the columns ``record_id``, ``chunk_no`` (zero-based), ``data``, ``bytes_so_far``,
``digest_so_far`` and ``is_last``. The two cumulative columns cover the payload up to the end of the chunk, so
the last chunk has the total size and digest. Neither the writer nor the reader buffers a whole record: payloads
of any size are streamed chunk by chunk, and their digests are verified incrementally.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentloom.llm.arrays import iter_bounded_slices
from rentloom.llm.documents import deduplicate_by_id
from rentloom.llm.storage import (
    create_file,
    create_output_directory,
    open_file,
    store,
    write_table,
)
from rentloom.llm.tasks import Batches, map_batches

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 100

_BATCH_BYTES = 4 << 20
_MAX_HEADER_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")

_CHUNK_COLUMNS = {
    "record_id": pa.string(),
    "chunk_no": pa.int64(),
    "data": pa.binary(),
    "bytes_so_far": pa.int64(),
    "digest_so_far": pa.string(),
    "is_last": pa.bool_(),
}
_CHUNK_SCHEMA = pa.schema(_CHUNK_COLUMNS)
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_READ_CHUNK_SCHEMA = pa.schema(
    {
        **_CHUNK_COLUMNS,
        "headers": _HEADER_FIELDS_TYPE,
        "http_headers": _HEADER_FIELDS_TYPE,
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "file": pa.string(),
        "position": pa.int64(),
        "size": pa.int64(),
    }
)


def chunk_payloads(payloads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows with a ``record_id`` and a string or binary ``payload`` into a chunk table.

    A null or empty payload produces one empty chunk. Rows with a null id are dropped, and rows are deduplicated
    by id, keeping the greatest payload in sort order. Other columns are ignored.
    """

    def split_payloads(batches: Batches) -> Iterator[dict]:
        for row in _rows(batches, "payload"):
            payload = row["payload"] or b""
            yield from _read_chunks(
                row["record_id"], io.BytesIO(payload), len(payload), chunk_bytes
            )

    deduplicated = deduplicate_by_id(
        payloads.select("record_id", F.col("payload").cast("binary")),
        "record_id",
        "payload",
    )
    return map_batches(
        deduplicated,
        lambda batches: _rows_to_batches(split_payloads(batches), _CHUNK_SCHEMA),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write ``.warc.gz`` files, one gzip member per record, to a new directory accessible to all executors.

    ``records`` has the columns ``record_id`` (a URI), ``target_uri``, ``content_type``, ``captured_at`` (a
    timestamp) and ``rank``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the record
    with the lowest rank, then id, is written as a response and the others as revisits of it. Returns an index
    of record locations, which is committed to ``_index`` in ``output_dir`` once all files are complete.

    Only records whose id is in both tables are written, and duplicate rows are written once. A missing target
    URI defaults to the record id, a missing timestamp to the Unix epoch, and a missing content type to
    ``application/octet-stream``; null ranks sort first. Control characters in headers are percent-encoded. A
    missing or corrupt chunk fails the job. Other columns are ignored, and empty input produces an empty index.
    """
    output_dir = create_output_directory(records.sparkSession, output_dir)
    headers = _build_record_headers(records, chunks, min_revisit_bytes)
    record_parts = headers.withColumn("chunk_no", F.lit(-1)).unionByName(
        chunks.select("record_id", "chunk_no", "data", "digest_so_far"),
        allowMissingColumns=True,
    )

    def write_partition(batches: Batches) -> Iterator[dict]:
        rows = _rows(batches, "data")
        if (first_row := next(rows, None)) is None:
            return
        filename = f"archive-{TaskContext.get().partitionId():06d}.warc.gz"
        with create_file(f"{output_dir}/{filename}") as file:
            for record_id, record_rows in groupby(
                chain([first_row], rows), key=itemgetter("record_id")
            ):
                if header := next(record_rows)["header"]:
                    offset, compressor = file.tell(), zlib.compressobj(
                        compression_level, wbits=16 + zlib.MAX_WBITS
                    )
                    for data in _serialize_record(record_id, header, record_rows):
                        file.write(compressor.compress(data))
                    file.write(compressor.flush())
                    yield {
                        "record_id": record_id,
                        "file": filename,
                        "position": offset,
                        "size": file.tell() - offset,
                    }

    sorted_parts = record_parts.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    index = map_batches(
        sorted_parts,
        lambda batches: _rows_to_batches(write_partition(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    return write_table(index, f"{output_dir}/_index")


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all uncompressed or gzipped WARC files in a directory into a chunk table.

    A record's last chunk also carries its WARC ``headers`` and, for HTTP messages, its ``http_headers``, both
    keyed by lowercase name. The payload of an HTTP message is its body as stored, without decoding. A record
    with no payload, such as a revisit, produces one empty chunk. A truncated or non-WARC file, or a response
    with a payload digest mismatch, fails the job.
    """

    def read_partition(batches: Batches) -> Iterator[dict]:
        for row in _rows(batches, "path"):
            with open_file(row["path"]) as file:
                is_gzipped = file.read(2) == b"\x1f\x8b"
                file.seek(0)
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if is_gzipped
                    else io.BufferedReader(file)
                )
                yield from _read_records(stream, chunk_bytes)

    files = spark.read.format("binaryFile").load(input_dir).select("path")
    return map_batches(
        files,
        lambda batches: _rows_to_batches(read_partition(batches), _READ_CHUNK_SCHEMA),
        from_arrow_schema(_READ_CHUNK_SCHEMA),
    )


def _build_record_headers(
    records: DataFrame, chunks: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Build each record's ``header`` struct. For revisits, ``original`` identifies the referenced response."""
    utc_time = F.expr(
        "timestampadd(SECOND, coalesce(unix_seconds(captured_at), 0), TIMESTAMP_NTZ '1970-01-01')"
    )
    captures = records.select(
        "record_id",
        "rank",
        F.coalesce(F.nullif("target_uri", F.lit("")), "record_id").alias("target_uri"),
        F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.coalesce("content_type", F.lit("application/octet-stream")).alias(
            "content_type"
        ),
    )
    payload_metadata = chunks.where("is_last").selectExpr(
        "record_id", "bytes_so_far AS size", "digest_so_far AS digest"
    )
    record_metadata = store(
        deduplicate_by_id(captures, "record_id", "target_uri").join(
            payload_metadata, "record_id"
        ),
        "records",
    )
    originals = (
        record_metadata.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct("rank", "record_id", "target_uri", "date")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    # Materialize so that both sides of the join have an exchange, which lets Spark split skewed digest partitions.
    joined = record_metadata.join(store(originals, "originals"), "digest", "left")
    original = F.when(
        F.col("first.record_id") != F.col("record_id"), F.col("first")
    ).alias("original")
    header = F.struct("target_uri", "date", "content_type", "size", "digest", original)
    return joined.select("record_id", header.alias("header"))


def _serialize_record(
    record_id: str, header: dict, chunks: Iterator[dict]
) -> Iterator[bytes]:
    original = header["original"]
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": header["content_type"], "Content-Length": header["size"]},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": header["date"],
        "WARC-Target-URI": header["target_uri"].replace(" ", "%20"),
        "WARC-Payload-Digest": f"sha256:{header['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original else header["size"]),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["WARC-Refers-To-Target-URI"] = original["target_uri"].replace(" ", "%20")
        fields["WARC-Refers-To-Date"] = original["date"]
    yield _serialize_header("WARC/1.1", fields) + http_header
    if not original:
        digest = hashlib.sha256()
        for chunk in chunks:
            digest.update(chunk["data"])
            if digest.hexdigest() != chunk["digest_so_far"]:
                raise ValueError(
                    f"A chunk of {record_id} up to number {chunk['chunk_no']} is missing or altered."
                )
            yield chunk["data"]
        if digest.hexdigest() != header["digest"]:
            raise ValueError(
                f"The payload of {record_id} changed while it was being written."
            )
    yield b"\r\n\r\n"


def _serialize_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items()]
    escaped_lines = [
        _CONTROL_CHARACTERS.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    return "\r\n".join([start_line, *escaped_lines, "", ""]).encode()


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}."
            )
        headers, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if not {"warc-record-id", "content-length"} <= headers.keys():
            raise ValueError("A WARC record is cut off, or lacks its id or length.")
        record_id = headers["warc-record-id"].strip("<>")
        size = int(headers["content-length"])
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, bytes_read = (
            _read_header_fields(stream, min(size, _MAX_HEADER_BYTES))
            if is_http
            else (None, 0)
        )
        expected_digest = (
            headers.get("warc-payload-digest", "")
            if headers.get("warc-type") == "response"
            else ""
        )
        chunks = _read_chunks(record_id, stream, size - bytes_read, chunk_bytes)
        for chunk in _verify_digest(
            chunks, "" if "warc-truncated" in headers else expected_digest
        ):
            yield (
                {**chunk, "headers": headers, "http_headers": http_headers}
                if chunk["is_last"]
                else chunk
            )


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next blank line. Return the fields and the number of bytes read."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        elif ":" in text:
            raw_name, value = text.split(":", 1)
            fields[name := raw_name.lower()] = value.strip()
    return fields, bytes_read


def _read_chunks(
    record_id: str, stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[dict]:
    """Yield the next ``size`` bytes of a stream as chunk table rows."""
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) != end - start:
            raise ValueError(f"The record {record_id} is cut off.")
        digest.update(data)
        yield dict(
            zip(
                _CHUNK_COLUMNS,
                (record_id, chunk_no, data, end, digest.hexdigest(), end == size),
            )
        )


def _verify_digest(chunks: Iterator[dict], expected_digest: str) -> Iterator[dict]:
    """Yield a record's chunks, verifying them against a digest such as ``sha1:<hex or base32>``."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        yield from chunks
        return
    digest = hashlib.new(algorithm)
    for chunk in chunks:
        digest.update(chunk["data"])
        yield chunk
    if value != digest.hexdigest() and value.rstrip("=") != _encode_base32(
        digest.digest()
    ):
        raise ValueError(f"The payload of {chunk['record_id']} contradicts its digest.")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _rows(batches: Batches, largest_column: str) -> Iterator[dict]:
    for batch in batches:
        sizes = pc.binary_length(batch[largest_column]).fill_null(0).to_numpy()
        for row_slice in iter_bounded_slices(sizes, _BATCH_BYTES):
            yield from batch[row_slice].to_pylist()


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group rows into size-bounded record batches, estimating each row as its ``data`` plus 1 KiB of overhead."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("data", b"")) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
