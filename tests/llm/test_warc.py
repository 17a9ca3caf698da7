"""Tests for WARC round trips and the handling of deliberately corrupted archives."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from rowtide.llm.queries import archive_round_trip, read_table
from rowtide.llm.warc import read_archives, write_archives
from rowtide.llm.warc_format import format_record, read_records
from tests.llm.support import (
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import frame

PAGE_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-03-01T00:00:00Z",
}
VALID_RECORD = format_record(FIELDS, b"body")


def compress_record(record):
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def outcomes(archive, limit=1 << 20):
    return [
        record.error or record.payload
        for record in read_records(io.BytesIO(archive), limit)
    ]


def test_sample_pages_round_trip_and_frames_decompress_independently(
    spark, sample_dir, tmp_path
):
    archive_dir = tmp_path / "with space"
    write_archives(
        read_table(spark, sample_dir, "pages"), str(archive_dir), archive_bytes=300_000
    )
    rows = read_table_rows(sample_dir, "pages", "page_id", "html")
    for load_bytes in (0, 1 << 30):
        records = read_archives(
            spark, str(archive_dir), load_bytes=load_bytes
        ).collect()
        assert {int(r.headers["page-id"]): r.payload.decode() for r in records} == dict(
            rows
        )
    assert len(records) == len(rows) and len(list(archive_dir.glob("*.warc.zst"))) == 3

    record = records[-1]
    archive = (archive_dir / record.path.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack("<II", archive[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
        archive[record.offset :][: record.length]
    )
    assert magic == 0x184D2A5D and decompressed.endswith(record.payload + b"\r\n\r\n")
    assert "ictionary" in outcomes(archive[8 + size :])[0]


def test_duplicate_payloads_become_revisit_records_referencing_max_page_id(
    spark, tmp_path
):
    long_text = generate_text(1, 300_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    texts = {
        1: warc_like_text,
        2: None,
        3: long_text,
        5: "",
        8: warc_like_text,
        4: warc_like_text,
    }
    rows = [
        (i, None if i == 2 else "http://a.example/ é\r\nX: y", text)
        for i, text in texts.items()
    ]
    pages_df = with_conflicting_columns(
        frame(spark, [*rows, rows[0], (None, "u", "no id")], PAGE_SCHEMA)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, response_id in {1: 8, 2: 5, 3: None, 4: 8, 5: None, 8: None}.items():
        payload = (texts[page_id] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if response_id else "response",
                response_id,
            )
        )
    assert collect_sorted_tuples(archive_round_trip(spark, str(tmp_path))) == expected


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert (
        write_archives(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "out")).count()
        == 0
    )
    assert read_archives(spark, str(tmp_path / "out")).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("bad", "complaint"),
    [
        (
            compress_record(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")),
            "no WARC header",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 4", b"Length: 5")),
            "content-length",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 4", b"Length: -4")),
            "content-length",
        ),
        (compress_record(VALID_RECORD + VALID_RECORD), "content-length"),
        (compress_record(VALID_RECORD[:-2]), "content-length"),
        (
            compress_record(VALID_RECORD.replace(b"WARC-Type:", b"Other:")),
            "missing warc-type",
        ),
        (
            compress_record(VALID_RECORD.replace(b"WARC-Type:", b"WARC Type")),
            "malformed header",
        ),
        (compress_record(VALID_RECORD.replace(b"2025-03", b"March")), "warc-date"),
        (
            compress_record(
                format_record({**FIELDS, "WARC-Block-Digest": "sha1:AAAA"}, b"x")
            ),
            "digest",
        ),
        (compress_record(VALID_RECORD)[:-4] + bytes(4), "checksum"),
        (compress_record(format_record(FIELDS, bytes(2 << 20))), "larger than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(bad, complaint):
    first, error, last = outcomes(
        compress_record(VALID_RECORD) + bad + compress_record(VALID_RECORD)
    )
    assert first == last == b"body" and complaint in error


def test_handles_extension_frames_uncompressed_dictionaries_and_folded_headers():
    samples = [
        format_record(FIELDS, generate_text(seed, 50).encode()) for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2000, samples, k=64, d=8)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    folded_header_frame = compressor.compress(
        VALID_RECORD.replace(b"Type: resource", b"Type:\r\n\tresource")
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    assert (
        outcomes(
            dictionary_frame
            + folded_header_frame
            + struct.pack("<II", 0x184D2A50, 2)
            + b"xx"
            + folded_header_frame
        )
        == [b"body"] * 2
    )
    assert outcomes(b"") == [] and outcomes(b"junk junk") == ["not a Zstandard frame"]


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress_record(VALID_RECORD) + compress_record(VALID_RECORD)[:-9]
    )
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_sorted_tuples(permissive_df, "error", "payload") == [
        (None, b"body"),
        ("archive ends inside a frame", None),
    ]
    with pytest.raises(Exception, match="archive ends inside a frame"):
        read_archives(spark, str(tmp_path)).collect()
