"""Read and write web pages as Zstandard-compressed WARC archives on any Spark-supported file system."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, row_number, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapemill.files.location import Location
from tapemill.functions.time import utc_moment
from tapemill.llm import warc_format
from tapemill.llm.frames import (
    aggregate_with_salt,
    compute_salt,
    materialize_and_release_shuffles,
    text_or_empty,
)
from tapemill.llm.warc_format import WarcError

SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, page_id long, refers_to long,"
    " payload binary, payload_bytes long, payload_digest string, fields map<string,string>, error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 32 * 2**10
_TRAINING_BYTES = 2**20
_BATCH_BYTES = 4 * 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
    level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response`` and
    the others, including duplicate rows, are ``revisit`` records that refer to it. Null ids sort last, a null html
    becomes an empty payload, and a null url becomes ``about:blank``. Spaces, control and non-ASCII characters in a url
    are percent-encoded. Each task trains its own dictionary and rolls over to a new archive after ``archive_bytes``.
    """
    warc_date = utc_moment(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, batch.num_rows, 256)
        )
        records = (
            _format_page_record(warc_date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive in _build_archives(records, archive_bytes, level):
            # Spark's text writer appends a newline to each row, so wrap that byte in a skippable frame.
            yield pa.record_batch(
                {
                    "archive": pa.array(
                        [archive + warc_format.build_extension_header(1)], pa.binary()
                    )
                }
            )

    # The text writer preserves the raw bytes and commits each archive exactly once, even if its task is retried.
    archives = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        serialize_partition, "archive binary"
    )
    writer = archives.select(col("archive").cast("string")).write
    writer.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(path)
    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / (name.removesuffix(".txt") + SUFFIX)
            )


def read_warc(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Recursively read the ``.warc.zst`` archives at ``path`` into a DataFrame with `RECORD_SCHEMA`.

    Validates frame checksums, versions, mandatory fields, lengths and SHA-1 digests. Corrupt data fails the job or,
    if ``strict`` is false, produces a row with only ``file``, ``offset`` and ``error``; reading then resumes at the
    next frame if it can be located. A revisit has no ``payload``, but carries the original payload's size and digest,
    and the original page id in ``refers_to``. Each task loads whole compressed archives into memory.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _iter_archive_rows(
                    memoryview(content.as_buffer()).cast("B")
                ):
                    if strict and "error" in row:
                        raise WarcError(f"{file}, byte {row['offset']}: {row['error']}")
                    rows.append({"file": file, **row})
                    buffered_bytes += 1024 + len(row.get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    return (
        files.where(col("length") > 0)
        .select("path", "content")
        .mapInArrow(parse_partition, schema)
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag duplicate payloads as ``revisits`` of the page ``original``; the ``copy`` number disambiguates repeats."""
    page_id = col("page_id")
    payload = col("payload")
    hashed = pages.select(
        page_id.cast("bigint").alias("page_id"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {"digest": unhex(sha2(payload, 256)), "salt": compute_salt(pages, "page_id")}
    )
    groups = aggregate_with_salt(
        hashed, ["digest"], "salt", original=(F.min, page_id), copies=(F.sum, lit(1))
    )
    salted_window = Window.partitionBy("digest", "salt").orderBy(
        page_id.asc_nulls_last(), "url"
    )
    is_original = col("copies").isNull() | (
        page_id.eqNullSafe(col("original")) & (col("copy") == 1)
    )
    is_revisit = ~is_original & (length(payload) >= min_revisit_bytes)
    return (
        hashed.join(
            materialize_and_release_shuffles(groups.where("copies > 1")),
            ["digest", "salt"],
            "left",
        )
        .withColumn("copy", row_number().over(salted_window))
        .select(
            "page_id",
            "url",
            "payload",
            "copy",
            "original",
            is_revisit.alias("revisits"),
        )
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    copy: int,
    original: int | None,
    revisits: bool,
) -> bytes:
    digest = warc_format.format_sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, copy),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if revisits:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(date, digest, original, 1)
        fields["Refers-To-Page-ID"] = original
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.format_record(
        fields, http_header.encode() + (b"" if revisits else payload)
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_archives(
    records: Iterator[bytes], archive_bytes: int, level: int
) -> Iterator[bytes]:
    samples = _take_bytes(records, _TRAINING_BYTES)
    if samples:
        dictionary_frame, compressor = warc_format.start_archive(
            samples, _DICTIONARY_BYTES, level
        )
        frames = map(compressor.compress, chain(samples, records))
        while archive_frames := _take_bytes(frames, archive_bytes):
            yield b"".join([dictionary_frame, *archive_frames])


def _take_bytes(items: Iterator[bytes], num_bytes: int) -> list[bytes]:
    """Consume and return items until their total size is at least ``num_bytes`` or the iterator is exhausted."""
    batch = []
    for item in items:
        batch.append(item)
        if (num_bytes := num_bytes - len(item)) <= 0:
            break
    return batch


def _iter_archive_rows(archive: memoryview) -> Iterator[dict]:
    next_offset = 0
    try:
        decompressor = warc_format.open_archive(archive)
        for offset, frame in warc_format.iter_record_frames(archive):
            next_offset = offset + len(frame)
            try:
                row = _record_to_row(
                    *warc_format.parse_record(
                        warc_format.decompress(decompressor, frame)
                    )
                )
            except WarcError as error:
                row = {"error": str(error)}
            yield {"offset": offset, **row}
    except WarcError as error:
        yield {"offset": next_offset, "error": str(error)}


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    http_headers = {}
    payload = block
    digest = fields.get("warc-payload-digest")
    if block and fields.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = warc_format.parse_message(block)
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_int_field(http_headers, "content-length")
    else:
        warc_format.check_digest(digest, payload, "payload")
        size = len(payload)
        digest = digest or warc_format.format_sha1_digest(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int_field(fields, "page-id"),
        "refers_to": _parse_int_field(fields, "refers-to-page-id"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "fields": list(fields.items()),
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    if name not in fields:
        return None
    digits = fields[name].removeprefix("-")
    if not (
        digits.isdecimal()
        and len(digits) < 20
        and -(2**63) <= int(fields[name]) < 2**63
    ):
        raise WarcError(f"{name} is not a 64-bit number")
    return int(fields[name])
