"""WARC 1.1 record serialization and Zstandard compression, following the IIPC specification.

An archive is an optional skippable frame with a dictionary, followed by one Zstandard frame per record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic numbers, in on-disk byte order.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
_DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_EXTENSION_FRAME_MAGIC = b"\x50\x2a\x4d\x18"

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """Raised when an archive or one of its records is corrupt."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC format: ``sha1:<base32 value>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``fields`` that are ``None`` and adding the Content-Length of ``block``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its fields, keyed by lowercase name, and its block. Raise `WarcError` if it is malformed."""
    version, fields, body = parse_message(record)
    if version not in _VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    if missing := [name for name in _MANDATORY_FIELDS if name not in fields]:
        raise WarcError(f"missing {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise WarcError("the record does not end with a blank line")
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"Content-Length is {fields['content-length']}, but the block has {len(block)} bytes"
        )
    check_digest(fields.get("warc-block-digest"), block, "block")
    return fields, block


def parse_message(message: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its start line, header fields and body."""
    header, blank_line, body = message.partition(_BLANK_LINE)
    if not blank_line:
        raise WarcError("the header has no end")
    start_line, *lines = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    fields = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon:
            raise WarcError(f"malformed header line {line[:40]!r}")
        fields[name.strip().lower()] = value.strip()
    return start_line, fields, body


def check_digest(expected_digest: str | None, data: bytes, part_name: str) -> None:
    """Raise `WarcError` if ``expected_digest`` is a SHA-1 digest (base32 or hex) that does not match ``data``."""
    algorithm, _, value = (expected_digest or "").upper().partition(":")
    if algorithm == "SHA1":
        digest = hashlib.sha1(data).digest()
        if value not in (base64.b32encode(digest).decode(), digest.hex().upper()):
            raise WarcError(f"the {part_name} does not match its digest")


def start_archive(
    samples: list[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``samples`` and return the leading dictionary frame and a compressor for the records.

    Falls back to compressing without a dictionary if there are too few samples to train on.
    """
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, k=512, d=8, f=16, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return (
        _DICTIONARY_FRAME_MAGIC
        + struct.pack("<I", len(compressed_dict))
        + compressed_dict,
        compressor,
    )


def build_extension_header(size: int) -> bytes:
    """Build the header of a skippable frame with ``size`` bytes of content."""
    return _EXTENSION_FRAME_MAGIC + struct.pack("<I", size)


def open_archive(archive: memoryview) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the archive's dictionary, if any. The dictionary may itself be compressed."""
    if archive[:4] != _DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = bytes(archive[8 : _find_frame_end(archive, 0)])
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = decompress(zstandard.ZstdDecompressor(), dictionary)
    if not dictionary.startswith(_DICTIONARY_MAGIC):
        raise WarcError("the leading frame holds no dictionary")
    try:
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
    except zstandard.ZstdError as error:
        raise WarcError(f"unusable dictionary: {error}") from error


def iter_record_frames(archive: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Yield the offset and bytes of each record's frame without decompressing it."""
    start = 0
    while start < len(archive):
        end = _find_frame_end(archive, start)
        if archive[start : start + 4] == _FRAME_MAGIC:
            yield start, archive[start:end]
        start = end


def decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | memoryview
) -> bytes:
    """Decompress one frame and verify its checksum."""
    try:
        return decompressor.decompressobj().decompress(frame)
    except zstandard.ZstdError as error:
        raise WarcError(str(error)) from error


def _find_frame_end(archive: memoryview, start: int) -> int:
    header = bytes(archive[start : start + 18])
    if (
        header[1:4] == _EXTENSION_FRAME_MAGIC[1:]
        and header[0] >> 4 == _EXTENSION_FRAME_MAGIC[0] >> 4
    ):
        end = start + 8 + int.from_bytes(header[4:8], "little")
    elif header.startswith(_FRAME_MAGIC) and len(header) > 5:
        end = start + zstandard.frame_header_size(header)
        is_last_block = False
        while not is_last_block and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last_block = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        has_checksum = header[4] >> 2 & 1
        end += 4 * has_checksum
    else:
        raise WarcError(f"no frame begins at byte {start}")
    if end > len(archive):
        raise WarcError(f"the frame at byte {start} is cut off")
    return end
