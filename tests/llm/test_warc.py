"""Test WARC write/read round trips and chunked payload streaming."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib

import pytest

from streetbook.llm.web.warc import (
    summarize_archived_pages,
    read_warc_chunks,
    write_warc,
    write_warc_chunks,
)
from streetbook.llm.web.warc_format import read_chunks
from tests.llm.corpora import SCHEMAS, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df

LONG_TEXT = generate_prose(random.Random(1), 300_000, "bb")
# A synthetic payload that looks like the start of another record.
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(spark, directory, **contents: bytes):
    for name, content in contents.items():
        (directory / name).write_bytes(content)
    return create_df(
        spark, "archive string", [((directory / name).as_uri(),) for name in contents]
    )


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, many_partitions):
    cases = [
        ((1, "http://a/", "same"), 7),
        ((7, "http://b/", "same"), None),
        ((3, None, "same"), 7),
        ((3, None, "same"), 7),
        ((None, "http://c/", "same"), None),
        ((4, "http://d/\r\nWARC-Type: x y", None), 5),
        ((5, "", ""), None),
        ((5, "", ""), None),
        ((6, "http://é/", EMBEDDED_WARC_HEADER), None),
        ((6, "http://f/", LONG_TEXT), 8),
        ((8, "http://g/", LONG_TEXT), None),
    ]
    pages_df = create_df(spark, SCHEMAS["pages"], [page for page, _ in cases])
    archives_df = write_warc(
        with_conflicting_columns(pages_df, "digest", "payload", "original"),
        f"{tmp_path}/a b%",
    )
    summary_df = summarize_archived_pages(read_warc_chunks(archives_df))

    expected = []
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (page_id, len(payload), sha1(payload), record_type, original_id)
        )
    assert_same_rows(summary_df.drop("url"), expected)
    urls = {row.page_id: row.url for row in summary_df.collect()}
    assert (urls[3], urls[4]) == ("about:blank", "http://d/%0D%0AWARC-Type:%20x%20y")


def test_chunks_reassemble_payload_and_include_running_digest(spark, tmp_path):
    archives_df = write_warc(
        create_df(spark, SCHEMAS["pages"], [(1, "a://b", LONG_TEXT)]), str(tmp_path)
    )
    chunks = (
        read_warc_chunks(archives_df, chunk_bytes=100_000).orderBy("chunk_no").collect()
    )

    assert len({chunk.record_id for chunk in chunks}) == 1 and len(chunks) > 20
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    payload = b""
    for chunk in chunks:
        payload += chunk.data
        assert len(chunk.data) <= 100_000
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            sha1(payload),
        )
    assert payload == LONG_TEXT.encode()


def test_streams_filtered_records_into_new_archives(spark, tmp_path):
    pages = [(1, "a://keep", LONG_TEXT), (2, "a://drop", "other"), (3, "a://keep", "")]
    archives_df = write_warc(
        create_df(spark, SCHEMAS["pages"], pages), f"{tmp_path}/all"
    )
    filtered_df = read_warc_chunks(archives_df).filter(
        "fields['warc-target-uri'] = 'a://keep'"
    )
    new_archives_df = write_warc_chunks(
        filtered_df.orderBy("digest_so_far"), f"{tmp_path}/chosen"
    )

    summary_df = summarize_archived_pages(read_warc_chunks(new_archives_df)).select(
        "page_id", "payload_digest"
    )
    assert_same_rows(summary_df, [(1, sha1(LONG_TEXT.encode())), (3, sha1(b""))])
    with pytest.raises(Exception, match="length that it states"):
        write_warc_chunks(filtered_df.filter("chunk_no != 2"), f"{tmp_path}/torn")


def test_reads_large_record_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    path.write_bytes(gzip.compress(make_warc_record(bytes(50_000_000)), 1))
    tracemalloc.start()
    with gzip.open(path) as archive:
        bytes_read = sum(len(chunk["data"]) for chunk in read_chunks(archive, 1 << 16))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 50_000_000 and peak_memory < 2_000_000


def test_archives_roll_over_with_one_gzip_member_per_record(spark, tmp_path):
    pages_df = create_df(
        spark, SCHEMAS["pages"], [(n, "a://b", "tiny") for n in range(9)]
    ).coalesce(1)
    archives_df = write_warc(
        pages_df, str(tmp_path), min_revisit_bytes=5, archive_bytes=700
    )
    assert [row.n_records for row in archives_df.collect()] == [3, 3, 3]
    for path in (tmp_path / "archives").iterdir():
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            content = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            assert content.endswith(b"Content-Length: 4\r\n\r\ntiny\r\n\r\n")


def test_handles_third_party_and_corrupt_archives(spark, tmp_path):
    valid_archive = make_warc_record(
        b"notes", "WARC-Type: warcinfo", "X-Folded: a", " b"
    ) + make_warc_record(
        b"HTTP/1.1 200 OK\r\n\r\nbody",
        "warc-type: response",
        "Content-Type: application/http",
    )
    # All but the first two archives are deliberately corrupt.
    archives_df = write_archives(
        spark,
        tmp_path,
        plain=valid_archive,
        empty=b"",
        cut=valid_archive[:-6],
        cut_gzip=gzip.compress(valid_archive) + gzip.compress(valid_archive)[:30],
        no_length=b"WARC/1.1\r\n\r\n",
        junk=b"<html>",
    )
    input_df = archives_df.union(archives_df).union(
        create_df(spark, "archive string", [(None,)])
    )
    chunks = read_warc_chunks(input_df).collect()
    assert_same_rows(
        [(chunk.archive.rpartition("/")[2], chunk.data) for chunk in chunks],
        [(name, data) for name in ("plain", "cut_gzip") for data in (b"notes", b"body")]
        + [("cut", b"notes")]
        + [(name, None) for name in ("cut", "cut_gzip", "no_length", "junk")],
    )
    assert all((chunk.data is None) == bool(chunk.error) for chunk in chunks)
    assert {c.fields["x-folded"] for c in chunks if c.record_type == "warcinfo"} == {
        "a b"
    }


def test_summary_raises_on_digest_mismatch(spark, tmp_path):
    invalid_record = make_warc_record(
        b"body", "WARC-Type: response", f"WARC-Payload-Digest: sha1:{sha1(b'other')}"
    )
    with pytest.raises(Exception, match="wrong digest"):
        summarize_archived_pages(
            read_warc_chunks(write_archives(spark, tmp_path, forged=invalid_record))
        )
