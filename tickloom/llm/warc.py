"""Write web pages to WARC archives and read archive records sequentially."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import warc_records
from tickloom.llm.tables import (
    broadcast_if_small,
    shuffle_cleanup,
    checkpoint_to_parquet,
)
from tickloom.llm.warc_records import WarcRecord, WarcError
from tickloom.session import run_concurrently
from tickloom.sources.storage import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")
_MAX_BATCH_RECORDS = 256
_MAX_BATCH_BYTES = 1 << 23
_MAX_CONCURRENT_RENAMES = 32

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_gzip_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original_id = page["refers_to"]
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": warc_records.format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_records.header("HTTP/1.1 200 OK", http_fields)
    if original_id is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
        fields["WARC-Refers-To-Page-ID"] = original_id
    return warc_records.compress(warc_records.format_record(fields, block))


def _to_text_line(archive: bytearray) -> pa.RecordBatch:
    """Strip the archive's last byte, which the text writer restores as the NUL line separator.

    That byte is the most significant byte of the last record's length, so it is NUL for records
    under 16 MiB. Larger records are followed by an empty gzip member, which readers skip.
    """
    if archive[-1]:
        archive += warc_records.compress(b"")
    return pa.record_batch({"line": [memoryview(archive)[:-1]]})


def _build_archives(
    date: str, size: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    archive = bytearray()
    for batch in rows:
        for start in range(0, len(batch), _MAX_BATCH_RECORDS):
            for page in batch.slice(start, _MAX_BATCH_RECORDS).to_pylist():
                archive += _build_gzip_member(page, date)
                if len(archive) >= size:
                    yield _to_text_line(archive)
                    archive = bytearray()
    if archive:
        yield _to_text_line(archive)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    archive_bytes: int = 1 << 25,
) -> None:
    """Write one record per row of `pages_df` to `.warc.gz` files in a new `output_dir`.

    Files roll over once they reach `archive_bytes`. Empty input creates a directory with no
    records. The payload is the UTF-8 encoded `html` (empty if null) and must be under 1 GiB.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest
    `page_id` is written as a response and the others as revisit records. Rows tied for that id are
    all responses, and null ids rank lowest. A null `url` becomes `about:blank`. Other columns are
    ignored.

    The gzip members go through Spark's built-in writer, so task retries leave no orphaned files,
    and the directory is published atomically.
    """
    spark = pages_df.sparkSession
    target = Location(pages_df.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already")
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.sha1("payload"))
    large_df = payloads_df.where(F.length("payload") >= min_revisit_bytes)
    digests_df = large_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.expr("count(*) n")
    )
    originals_df = broadcast_if_small(
        checkpoint_to_parquet(digests_df.where("n > 1").drop("n"))
    )
    records_df = payloads_df.join(originals_df, "digest", "left").withColumn(
        "refers_to", F.expr("if(page_id <=> original, NULL, original)")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    lines_df = records_df.mapInArrow(
        partial(_build_archives, timestamp, archive_bytes), "line binary"
    )
    writer = lines_df.selectExpr("string(line)").write.option("maxRecordsPerFile", 1)

    def write(path: str) -> None:
        with shuffle_cleanup(spark):
            writer.text(path, lineSep="\0")
        staging = Location(spark, path)

        def rename(name: str) -> None:
            (staging / name).move_to(staging / f"{name.removesuffix('.txt')}.warc.gz")

        run_concurrently(spark, rename, staging.children(), _MAX_CONCURRENT_RENAMES)

    target.publish(write)


def _parse_int(text: str | None) -> int | None:
    if text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    digest = record.fields.get("warc-payload-digest")
    is_revisit = fields.get("warc-type") == "revisit"
    content_length = _parse_int(record.http_fields.get("content-length"))
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload": None if is_revisit else record.payload,
        "payload_bytes": content_length if is_revisit else len(record.payload),
        "payload_digest": digest and warc_records.parse_digest(digest).hex(),
    }


def _iter_archive_rows(stream: BinaryIO) -> Iterator[dict]:
    """Yield one row per record, continuing past malformed records but not corrupt gzip data."""
    try:
        for offset, content in warc_records.iter_gzip_members(stream):
            try:
                yield {"offset": offset} | _record_to_row(
                    warc_records.parse_record(content)
                )
            except WarcError as error:
                yield {"offset": offset, "error": f"at offset {offset}, {error}"}
    except WarcError as error:
        yield {"error": str(error)}


def _read_archive_batches(
    strict: bool, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _iter_archive_rows(pa.BufferReader(content.as_buffer())):
                if strict and "error" in row:
                    raise ValueError(f"{path}: {row['error']}")
                rows.append(row | {"archive": path})
                buffered_bytes += len(row.get("payload") or b"")
                if (
                    len(rows) == _MAX_BATCH_RECORDS
                    or buffered_bytes >= _MAX_BATCH_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> DataFrame:
    """Read the `.warc.gz` files in `input_dir` as one row per record, verifying digests.

    `archive` and `offset` locate the record. Revisit records have a null `payload`, but carry the
    `payload_bytes` and hexadecimal `payload_digest` of the page in `refers_to`. Corrupt data fails
    the job in `strict` mode and otherwise produces a row with `error` set. Empty files and
    directories produce no rows.

    Spark loads each archive from any supported file system and rejects files over 2 GiB. A task
    keeps the compressed archive in memory and decompresses one record at a time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    contents_df = files_df.select("path", "content")
    return contents_df.mapInArrow(
        partial(_read_archive_batches, strict), from_arrow_schema(_RECORD_SCHEMA)
    )
