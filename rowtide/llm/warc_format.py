"""WARC 1.1 records and their Zstandard container (IIPC, "Zstandard Compression for WARC Files").

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each record is a single frame, so it can be fetched by offset and decoded independently.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers: standard frame, first of the 16 skippable frame types, and dictionary frame.
_FRAME = 0xFD2FB528
_SKIPPABLE = 0x184D2A50
_DICTIONARY = 0x184D2A5D
# Header fields that every record must have.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*)")
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass
class Record:
    """A frame's offset and length in its archive, with the parsed record or an ``error``."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record with the given headers, adding ``Content-Length``."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores ``dictionary`` at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY, len(compressed)) + compressed


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode an archive one frame at a time.

    A corrupt record is yielded with its ``error`` set, and reading continues. A framing error is
    reported once and stops the read, since the start of the next frame cannot be determined.
    """
    reader = _FrameReader(stream, max_record_bytes)
    decoder = zstandard.ZstdDecompressor()
    try:
        for magic, frame in reader:
            if magic == _DICTIONARY and reader.start == 0:
                if frame.startswith(zstandard.FRAME_HEADER):
                    frame = _decompress_frame(decoder, frame, max_record_bytes)
                decoder = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(frame)
                )
            elif magic == _FRAME:
                record = Record(reader.start, len(frame))
                try:
                    record.headers, record.payload = _parse_record(
                        _decompress_frame(decoder, frame, max_record_bytes)
                    )
                except (WarcError, zstandard.ZstdError) as error:
                    record.error = str(error)
                yield record
    except (WarcError, zstandard.ZstdError) as error:
        yield Record(reader.start, reader.position - reader.start, error=str(error))


class _FrameReader:
    """Splits a stream into frames by their headers, without decompressing them."""

    def __init__(self, stream: BinaryIO, limit: int) -> None:
        self._stream, self._limit = stream, limit
        self.start = self.position = 0

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        """Yield each frame's magic number and raw bytes (content only for skippable frames)."""
        while first_byte := self._stream.read(1):
            self.start, self.position = self.position, self.position + 1
            magic_bytes = first_byte + self._read(3)
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME:
                yield magic, b"".join([magic_bytes, *self._frame_parts()])
            elif magic & ~0xF == _SKIPPABLE:
                yield magic, self._read(int.from_bytes(self._read(4), "little"))
            else:
                raise WarcError("not a Zstandard frame")

    def _frame_parts(self) -> Iterator[bytes]:
        descriptor = self._read(1)
        yield descriptor
        yield self._read(
            zstandard.frame_header_size(zstandard.FRAME_HEADER + descriptor) - 5
        )
        is_last = False
        while not is_last:
            header = self._read(3)
            bits = int.from_bytes(header, "little")
            is_last = bits & 1
            is_rle_block = bits >> 1 & 3 == 1
            yield header
            yield self._read(1 if is_rle_block else bits >> 3)
        has_checksum = descriptor[0] & 4
        yield self._read(4 if has_checksum else 0)

    def _read(self, size: int) -> bytes:
        if self.position + size - self.start > self._limit:
            raise WarcError(f"frame larger than {self._limit} bytes")
        data = self._stream.read(size)
        self.position += len(data)
        if len(data) < size:
            raise WarcError("archive ends inside a frame")
        return data


def _decompress_frame(
    decoder: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    chunks, size = [], 0
    for chunk in decoder.read_to_iter(frame):
        chunks.append(chunk)
        if (size := size + len(chunk)) > limit:
            raise WarcError(f"record larger than {limit} bytes")
    return b"".join(chunks)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate a record.

    Returns the headers keyed by lowercase name, and the payload (the block minus any HTTP header).
    """
    header, separator, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1") or not separator:
        raise WarcError("no WARC header")
    headers = {}
    for line in lines:
        if not (match := _FIELD.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:80]!r}")
        name, value = match[1].lower(), match[2].strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise WarcError("malformed warc-date")

    block = body[: -len(_BLANK_LINE)]
    length = headers["content-length"]
    if not body.endswith(_BLANK_LINE) or length.lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise WarcError(f"content-length {length[:20]} does not match the record")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    _check_digest(headers, "warc-block-digest", block)
    # For partial, revisit and chunked records, the payload digest is not over the stored bytes.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if not (
        is_partial
        or headers["warc-type"] == "revisit"
        or b"chunked" in http_header.lower()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise WarcError(f"{name} does not match")
