"""Read and write directories of ``.warc.zst`` archives, one task per file."""

from __future__ import annotations

import io
import math
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_partitions,
    checkpoint,
    sanitize_text,
)
from rowtide.llm.warc_format import (
    Record,
    WarcError,
    build_dictionary_frame,
    format_record,
    read_records,
    sha1_base32,
)
from rowtide.operators.joins import lookup_join
from rowtide.sources.files import Location

_RECORDS_SCHEMA = (
    "path string, offset long, length long, headers map<string, string>, payload binary, "
    "error string"
)
# WARC 1.1 profile for a record whose payload is already stored in an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Dictionary training: pages to sample, bytes from each end of a page, maximum dictionary size.
_SAMPLE_PAGES = 1000
_SAMPLE_BYTES = 4096
_DICTIONARY_BYTES = 112_640


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    load_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at or under ``path``, one row per record.

    Returns the frame's ``path``, ``offset`` and ``length``; ``record_type``, ``record_id``, ``url``
    and all ``headers`` keyed by lowercase name; the ``payload`` without its HTTP header; and
    ``error``. Checksums, required fields, lengths and digests are validated. A corrupt record fails
    the job if ``strict``; otherwise it produces a row with only its location and ``error``. Empty
    files and directories produce no rows.

    Spark loads files of up to ``load_bytes``. Larger files are streamed through Arrow's file
    systems (local, HDFS, S3, GCS or Azure) one record at a time to limit task memory.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", "*.warc.zst").load(path)
    small_df = files.filter(F.col("length") <= load_bytes).select("path", "content")
    large_df = files.filter(F.col("length") > load_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    decode = partial(_decode_files, strict=strict, limit=max_record_bytes)
    fields = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    records = map_batches(small_df.union(large_df), decode, _RECORDS_SCHEMA)
    return records.withColumns(
        {name: F.col("headers")[field] for name, field in fields.items()}
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new ``folder`` and return the files written.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    becomes a ``response`` record and the others become ``revisit`` records that refer to it. Each
    record stores its page id in the ``Page-ID`` header. Each file holds about ``archive_bytes`` of
    payload and is committed atomically, under a name that is stable across task retries.

    A null ``html`` becomes an empty payload and a null ``url`` becomes a URN. Rows with a null id
    are dropped, and rows with the same id are deduplicated deterministically. Pages are never
    truncated, other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    df = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    summary_sql = (
        "struct(unhex(sha2(payload, 256)) AS sum, length(payload) AS size) AS summary"
    )
    by_page = df.selectExpr("page_id", summary_sql).groupBy("page_id")
    summaries = by_page.agg(F.max("summary").alias("summary")).select(
        "page_id", "summary.*"
    )
    summaries = checkpoint(summaries, "payloads")
    count, total_bytes = summaries.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()

    candidates = summaries.filter(F.col("size") >= revisit_bytes)
    responses = candidates.groupBy("sum").agg(F.max("page_id").alias("response"))
    revisits = lookup_join(candidates, responses, ["sum"]).filter("page_id != response")
    revisits = checkpoint(revisits.select("page_id", "response"), "revisits")

    # Shuffle the pages only once: deduplication, the join and the write reuse this partitioning.
    min_partitions = min(spark.sparkContext.defaultParallelism, 1 + (total_bytes >> 20))
    partitioned = df.repartition(
        max(min_partitions, math.ceil(total_bytes / archive_bytes)), "page_id"
    )
    window = Window.partitionBy("page_id").orderBy(F.sha2("payload", 256).desc(), "url")
    deduped = partitioned.withColumn("version", F.row_number().over(window)).filter(
        "version = 1"
    )
    joined = deduped.join(revisits, "page_id", "left").select(*df.columns, "response")

    target.make_folder()
    dictionary = _train_zstd_dictionary(df, count, date)
    write_partition = partial(
        _write_file, folder=target.absolute, dictionary=dictionary, date=date
    )
    manifest = map_partitions(
        joined.sortWithinPartitions("page_id"),
        write_partition,
        "path string, records long",
    )
    return checkpoint(manifest, "archives")


def _train_zstd_dictionary(df: DataFrame, count: int, date: str) -> bytes:
    """Train a compression dictionary on common page markup; empty if there are too few samples."""
    head = F.substring("payload", 1, _SAMPLE_BYTES)
    tail = F.substring("payload", -_SAMPLE_BYTES, _SAMPLE_BYTES)
    head_and_tail = F.when(
        F.length("payload") > 2 * _SAMPLE_BYTES, F.concat(head, tail)
    )
    sampled_df = df.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(1 + count // _SAMPLE_PAGES)) == 0
    )
    sample = sampled_df.withColumn("payload", F.coalesce(head_and_tail, "payload"))
    sample = sample.orderBy("page_id", "payload").limit(2 * _SAMPLE_PAGES).collect()
    records = [_format_page_record(*row, None, date) for row in sample]
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(
            dict_size, records, k=256, d=8, level=3
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _format_page_record(
    page_id: int, url: str, payload: bytes, response_id: int | None, date: str
) -> bytes:
    digest = sha1_base32(payload)

    def make_record_id(page: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=")
        or f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload)
    if response_id is None:
        return format_record(headers, block + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(response_id),
    }
    return format_record(headers, block)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, date: str
) -> Iterator[Columns]:
    pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
    if (page := next(pages, None)) is None:
        return
    fs, root = _resolve_file_system(folder)
    filename = f"pages-{TaskContext.get().partitionId():06}.warc.zst"
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        if dictionary:
            stream.write(build_dictionary_frame(dictionary))
        while page is not None:
            stream.write(compressor.compress(_format_page_record(*page, date)))
            page, num_records = next(pages, None), num_records + 1
    fs.move(temp_path, f"{root}/{filename}")
    yield {"path": [f"{folder}/{filename}"], "records": [num_records]}


def _decode_files(batch: pa.RecordBatch, strict: bool, limit: int) -> Iterator[Columns]:
    for path, content in zip(batch["path"].to_pylist(), batch["content"]):
        if content.is_valid:
            stream = io.BytesIO(content.as_buffer())
        else:
            fs, fs_path = _resolve_file_system(path)
            stream = fs.open_input_stream(
                fs_path, compression=None, buffer_size=1 << 20
            )
        with stream:
            buffer, buffered_bytes = [], 0
            for record in read_records(stream, limit):
                if strict and record.error:
                    raise WarcError(f"{path} at byte {record.offset}: {record.error}")
                buffer.append(record)
                buffered_bytes += record.length + len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield _columns(path, buffer)
                    buffer, buffered_bytes = [], 0
            yield _columns(path, buffer)


def _columns(path: str, records: list[Record]) -> Columns:
    fields = {
        name: [getattr(r, name) for r in records] for name in Record.__annotations__
    }
    return {"path": [path] * len(records), **fields}


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
