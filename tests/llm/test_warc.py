from __future__ import annotations

import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tapemill.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from tapemill.llm.warc import read_warc, write_warc
from tapemill.llm.warc_format import format_record, format_sha1_digest
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    create_documents_df,
    random_text,
)
from tests.support import assert_rows, collect_sorted_rows

# Synthetic pages. One has a payload and a URL that mimic WARC record headers.
PAGES = [
    *((*row, None) for row in EDGE_CASE_DOCS),
    (
        8,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "https://example.org/é\r\nWARC-Type: revisit",
    ),
    *(
        (n, random_text(80, n if n % 3 else "hot"), f"https://example.org/{n}")
        for n in range(100, 1_000)
    ),
]


def create_pages_df(spark, rows):
    return create_documents_df(spark, rows, "url").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def make_resource_record(payload: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2025-03-10T00:00:00Z",
    }
    return format_record(
        {**headers, "WARC-Payload-Digest": format_sha1_digest(payload)}, payload
    )


@pytest.mark.parametrize("least", [0, 2])
def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path, least):
    write_warc(
        create_pages_df(spark, PAGES),
        str(tmp_path / "out"),
        min_revisit_bytes=least,
        archive_bytes=20_000,
    )
    records_df = read_warc(spark, str(tmp_path / "out"))

    first_id_by_payload, expected = {}, []
    for page_id, html, _ in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        is_revisit = payload in first_id_by_payload and len(payload) >= least
        record_fields = (
            ("revisit", first_id_by_payload[payload], None)
            if is_revisit
            else ("response", None, payload)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (page_id, len(payload), format_sha1_digest(payload), *record_fields)
        )
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows(actual_df, expected)

    ids, referenced_ids, urls = zip(
        *records_df.select(
            "record_id", col("fields")["warc-refers-to"], "url"
        ).collect()
    )
    assert len(set(ids)) == len(ids)
    assert set(referenced_ids) - {None} <= {
        record_id
        for record_id, referenced_id in zip(ids, referenced_ids)
        if referenced_id is None
    }
    assert {
        "about:blank",
        "https://example.org/%C3%A9%0D%0AWARC-Type:%20revisit",
    } <= set(urls)


def test_archive_is_readable_by_standard_zstd_reader(spark, tmp_path):
    write_warc(create_pages_df(spark, PAGES), str(tmp_path / "out"))
    archive = max(
        (file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst")), key=len
    )
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        io.BytesIO(archive), read_across_frames=True
    )
    decompressed = reader.read()
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: re"
    ) and decompressed.endswith(b"\r\n\r\n")


def test_reports_corrupt_records_and_still_reads_valid_ones(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2_000, [make_resource_record(random_text(30, n).encode()) for n in range(200)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, write_content_size=False
    ).compress
    valid_record = make_resource_record(b"hello")
    # Deliberately corrupted frames, keyed by a substring of the expected error message.
    corrupt_frames = {
        "unknown version": compress(valid_record.replace(b"WARC/1.1", b"WARC/7.0")),
        "missing warc-date": compress(valid_record.replace(b"WARC-Date", b"WARC-Gate")),
        "malformed header": compress(valid_record.replace(b"WARC-Type:", b"WARC-Type")),
        "Content-Length is 4": compress(
            valid_record.replace(b"Length: 5", b"Length: 4")
        ),
        "Content-Length is 5": compress(valid_record + valid_record),
        "blank line": compress(valid_record[:-1]),
        "its digest": compress(valid_record.replace(b"hello", b"jello")),
        "checksum": compress(valid_record)[:-4] + b"0000",
        "cut off": compress(valid_record)[:-9],
    }
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    *complete_frames, truncated_frame = corrupt_frames.values()
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(
            [
                dictionary_frame,
                *complete_frames,
                compress(make_resource_record(b"z" * 400_000)),
                truncated_frame,
            ]
        )
    )
    (tmp_path / "b.warc.zst").write_bytes(b"not an archive")

    rows = collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False).select(
            "file", "offset", "error", "payload_bytes"
        )
    )
    errors = [error for _, _, error, _ in rows if error]
    assert all(
        expected in error
        for expected, error in zip([*corrupt_frames, "no frame"], errors, strict=True)
    )
    assert [size for _, _, error, size in rows if not error] == [400_000]
    with pytest.raises(PythonException, match="WarcError"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(create_pages_df(spark, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    assert_rows(
        warc_round_trip(spark, sample_data),
        run_corpus_sql(sample_data, WARC_ROUND_TRIP_SQL),
    )
