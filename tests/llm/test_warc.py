"""Tests for WARC round trips and corruption detection. Pages and corrupt records are synthetic."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from tests.llm import corpora
from tests.llm.corpora import to_multiset
from tickloom.llm.warc import read_archives, write_archives
from tickloom.llm.warc_records import compress, format_record

PAGE_SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    big_html = "é" * 500
    small_html = "x" * 999
    huge_html = "0123456789abcdef" * (2**20 + 1)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    pages = [
        (1, big_html),
        (3, big_html),
        (3, big_html),
        (None, big_html),
        (4, small_html),
        (5, small_html),
        (6, None),
        (7, ""),
    ]
    rows = [(page_id, "http://example.com/", html) for page_id, html in pages]
    rows += [
        (8, None, huge_html),
        (-9, "http://example.com/é \r\nWARC-Type: x", warc_like_html),
    ]
    output_dir = str(tmp_path / "archives")
    write_archives(corpora.table(spark, rows, PAGE_SCHEMA), output_dir)

    def make_expected_record(page_id: int | None, payload: bytes) -> tuple:
        is_revisit = payload == big_html.encode() and page_id != 3
        type_fields = (
            ("revisit", 3, None)
            if is_revisit
            else ("response", None, zlib.crc32(payload))
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    write_archives(
        corpora.table(spark, rows, PAGE_SCHEMA), f"{output_dir}_of_one", archive_bytes=1
    )
    assert len(list(tmp_path.glob("archives_of_one/*.warc.gz"))) == len(rows)
    for path in (f"{output_dir}_of_one", output_dir):
        records = read_archives(spark, path)
        actual = records.selectExpr(*columns, "crc32(payload)")
        assert to_multiset(actual) == to_multiset(
            make_expected_record(row[0], (row[2] or "").encode()) for row in rows
        )

    edge_case_record = records.filter("page_id = -9").first()
    member = Path(edge_case_record.archive.removeprefix("file:")).read_bytes()[
        edge_case_record.offset :
    ]
    assert (
        zlib.decompressobj(31)
        .decompress(member)
        .endswith(warc_like_html.encode() + b"\r\n\r\n")
    )
    assert edge_case_record.url == "http://example.com/é%20%0D%0AWARC-Type:%20x"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir).glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(corpora.table(spark, rows, PAGE_SCHEMA), output_dir)


@pytest.mark.parametrize(("archive_bytes", "n_archives"), [(1 << 25, 3), (1 << 30, 1)])
def test_large_archives_round_trip_on_hadoop_only_filesystem(
    spark, tmp_path, archive_bytes, n_archives
):
    mount_key = f"fs.viewfs.mounttable.pages{n_archives}.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    noise_expr = "array_join(transform(sequence(1, 16384), n -> string(unhex(sha2(id || n, 512)))), '')"
    pages = spark.range(100, 170, 1, 1).selectExpr(
        "id page_id", "'x' url", f"{noise_expr} AS html"
    )
    output_dir = f"viewfs://pages{n_archives}/shared/archives"
    write_archives(
        pages, output_dir, min_revisit_bytes=1 << 21, archive_bytes=archive_bytes
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("archives/*.warc.gz"))
        > 70 << 20
    )
    agg_exprs = [
        "count(DISTINCT archive)",
        "count(DISTINCT payload_digest)",
        "sum(length(payload))",
    ]
    assert read_archives(spark, output_dir).selectExpr(*agg_exprs).first() == (
        n_archives,
        70,
        70 << 20,
    )


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    digest = "sha256:" + hashlib.sha256(b"hello").hexdigest()
    valid_record = format_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest}, b"hello"
    )
    corrupt_cases = {
        "warc-block-digest does not match": compress(
            valid_record.replace(b"hello", b"jello")
        ),
        "warc-payload-digest does not match": compress(
            valid_record.replace(b"sha256:2", b"sha256:3")
        ),
        "does not reach the end": compress(
            valid_record.replace(b"Length: 5", b"Length: 4")
        ),
        "no WARC header": compress(b"<html>"),
        "is cut off": compress(valid_record) + compress(valid_record)[:-3],
    }
    (tmp_path / "a.warc.gz").write_bytes(b"".join(corrupt_cases.values()))
    (tmp_path / "b.warc.gz").write_bytes(b"not gzip")
    (tmp_path / "c.warc.gz").write_bytes(b"")
    rows = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in rows if row.error is None] == [b"hello"]
    for expected_error in [*corrupt_cases, "is damaged"]:
        assert sum(expected_error in (row.error or "") for row in rows) == 1
    with pytest.raises(Exception, match=r"\.warc\.gz: "):
        read_archives(spark, str(tmp_path)).collect()
