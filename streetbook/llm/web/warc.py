"""Write pages to WARC archives and read archives as a table of payload chunks.

Each task streams its archives to or from shared storage using Arrow file systems. Payloads of any
size are read as numbered chunks with a running digest, so a full record is never held in memory,
and the last chunk provides the total digest and length without an aggregation. The table can be
stored, filtered, and streamed into new archives.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetbook.llm.text.batches import limit_arrow_batch_size, iter_slices
from streetbook.llm.web.warc_format import (
    MalformedArchiveError,
    read_chunks,
    write_record,
)
from streetbook.operators.relational import join_lookup_table
from streetbook.sources.filesystem import StoragePath
from streetbook.sources.scratch import materialize, temporary_tables, write_table

RESPONSE, REVISIT = "response", "revisit"
CHUNK_BYTES = 32 << 10
ARCHIVE_BYTES = 256 << 20

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORDS_PER_GROUP = 1000
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_CHUNK_SCHEMA = (
    "archive string, record_no bigint, record_id string, record_type string, chunk_no bigint, "
    "data binary, bytes_so_far bigint, digest_so_far string, is_last boolean, "
    "fields map<string, string>, http_head binary, error string"
)

Record = tuple[dict[str, str], Iterable[bytes]]


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits that reference it and have no payload.
    Null html is treated as empty, a null url becomes ``about:blank``, and spaces and control
    characters in a url are percent-encoded. A page without an id is always a response. Duplicate
    rows are all written, with the same record id. Other columns are ignored, and empty input
    produces no archives.

    Archives roll over once they reach ``archive_bytes``. The result, ``archive`` and ``n_records``,
    is also stored as the table ``manifest`` in ``output_dir``. It lists only files from successful
    tasks, so use it to locate the archives: a failed task can leave orphaned files behind.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")}
    )
    with temporary_tables(pages.sparkSession):
        revisits = materialize(
            _find_revisits(pages.where(F.col("size") >= min_revisit_bytes))
        )
        annotated_pages = join_lookup_table(pages, revisits, ["page_id", "digest"])
        return _write(
            annotated_pages,
            partial(_pages_to_records, date=date),
            output_dir,
            archive_bytes,
        )


def write_warc_chunks(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write archives like :func:`write_warc`, from :func:`read_warc_chunks` rows in any order.

    Each record is streamed from its sorted chunks. A missing or duplicate chunk fails the job.
    """
    record_bucket = F.floor(F.col("record_no") / _RECORDS_PER_GROUP)
    sorted_chunks = (
        chunks.where(F.col("error").isNull())
        .select("archive", "record_no", "chunk_no", "fields", "http_head", "data")
        .repartition("archive", record_bucket)
        .sortWithinPartitions("archive", "record_no", "chunk_no")
    )
    return _write(sorted_chunks, _chunks_to_records, output_dir, archive_bytes)


def read_warc_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read payload chunks from each ``archive``, the URI of a plain or gzipped WARC file.

    Each row has ``archive``, ``record_no``, ``record_id``, ``record_type``, a zero-based
    ``chunk_no``, at most ``chunk_bytes`` of ``data``, and the running length and base32 SHA-1 of
    the payload, which cover the full payload when ``is_last`` is true. It also has the record's
    ``fields``, keyed by lowercase name, and its ``http_head``. An empty payload is one empty chunk.

    A corrupt archive yields the chunks before the corruption, followed by a row with only
    ``archive`` and ``error``. Null and duplicate URIs are skipped.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for chunk in _read_archive_chunks(uri, chunk_bytes):
                buffer.append({"archive": uri, **chunk})
                n_bytes += len(chunk.get("data", b"")) + _ROW_OVERHEAD_BYTES
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # Each URI is only a few bytes but points to a large file, so use about one task per archive.
    uris = archives.select("archive").dropna()
    return (
        uris.repartition(max(uris.count(), 1), "archive")
        .distinct()
        .mapInArrow(read_partition, _CHUNK_SCHEMA)
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit in ``chunks``, with its full payload size and digest.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. A revisit takes its size, digest and ``refers_to`` (a page id) from
    the response it references; they are null if that response is missing. A corrupt archive, or a
    response that does not match its declared SHA-1, fails the job.
    """
    expected_digest = F.col("fields")["warc-payload-digest"]
    digest_mismatch = expected_digest.startswith("sha1:") & (
        expected_digest != F.concat(F.lit("sha1:"), "digest_so_far")
    )
    is_response_end = F.col("is_last") & (F.col("record_type") == RESPONSE)
    digest_error = F.when(
        is_response_end & digest_mismatch, "a payload has the wrong digest"
    )
    error_message = F.concat("archive", F.lit(": "), F.coalesce("error", digest_error))
    is_page_end = F.col("is_last") & F.col("record_type").isin(RESPONSE, REVISIT)
    records = materialize(
        chunks.where(
            F.when(error_message.isNull(), is_page_end).otherwise(
                F.raise_error(error_message)
            )
        ).select(
            _get_header_field(_PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            "record_type",
            F.lit(None).cast("bigint").alias("refers_to"),
            _get_header_field("WARC-Target-URI").alias("url"),
            F.coalesce(_get_header_field("WARC-Refers-To"), "record_id").alias(
                "response_id"
            ),
        )
    )
    responses = records.where(F.col("record_type") == RESPONSE)
    payloads = responses.select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = records.where(F.col("record_type") == REVISIT).drop(
        *payloads.columns[1:]
    )
    resolved = join_lookup_table(revisits, payloads.distinct(), "response_id")
    return responses.unionByName(resolved).drop("response_id")


def _get_header_field(name: str) -> Column:
    return F.col("fields")[name.lower()]


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map duplicates (``page_id``, ``digest``) to their ``original`` without shuffling payloads."""
    digests = materialize(pages.select("page_id", "digest"))
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    return (
        join_lookup_table(digests, originals, "digest")
        .where("page_id < original")
        .distinct()
    )


def _pages_to_records(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[Record]:
    for batch in batches:
        for page, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        ):
            is_revisit = page["original"] is not None
            url = re.sub(
                r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or ""
            )
            fields = {
                "WARC-Type": REVISIT if is_revisit else RESPONSE,
                "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
                "WARC-Date": date,
                "WARC-Target-URI": url or "about:blank",
                "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
                "Content-Type": "application/http; msgtype=response",
            }
            if page["page_id"] is not None:
                fields[_PAGE_ID_FIELD] = str(page["page_id"])
            if is_revisit:
                fields["WARC-Profile"] = _REVISIT_PROFILE
                fields["WARC-Refers-To"] = _record_id(page["original"], page["digest"])
            http_head = _HTTP_HEAD.format(page["size"]).encode()
            body = b"" if is_revisit else payload.as_buffer()
            fields["Content-Length"] = str(len(http_head) + len(body))
            offsets = range(0, len(body), CHUNK_BYTES)
            yield fields, [
                http_head,
                *(body[offset : offset + CHUNK_BYTES] for offset in offsets),
            ]


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}').urn}>"


def _chunks_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    rows = (
        row
        for batch in batches
        for batch_slice in iter_slices(batch)
        for row in batch_slice.to_pylist()
    )
    for _, chunks in groupby(rows, itemgetter("archive", "record_no")):
        first_chunk = next(chunks)
        leading_parts = [first_chunk["http_head"] or b"", first_chunk["data"]]
        yield dict(first_chunk["fields"]), chain(
            leading_parts, map(itemgetter("data"), chunks)
        )


def _write(
    df: DataFrame,
    to_records: Callable[..., Iterator[Record]],
    output_dir: str,
    archive_bytes: int,
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    output_uri = StoragePath(df.sparkSession, f"{output_dir}/archives").arrow_uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, n_records in _write_archives(
            to_records(batches), output_uri, archive_bytes
        ):
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    manifest = df.mapInArrow(write_partition, "archive string, n_records bigint")
    return write_table(manifest, f"{output_dir}/manifest")


def _write_archives(
    records: Iterator[Record], output_uri: str, archive_bytes: int
) -> Iterator[tuple[str, int]]:
    fs, path = FileSystem.from_uri(output_uri)
    for first_record in records:
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with fs.open_output_stream(
            f"{path}/{filename}.open", None, _BUFFER_BYTES
        ) as archive:
            for record in chain([first_record], records):
                write_record(archive, *record)
                n_records += 1
                if archive.tell() >= archive_bytes:
                    break
        fs.move(f"{path}/{filename}.open", f"{path}/{filename}")
        yield f"{output_uri}/{filename}", n_records


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        archive: BinaryIO = io.BufferedReader(stream, _BUFFER_BYTES)
        if archive.peek(2).startswith(b"\x1f\x8b"):
            archive = gzip.GzipFile(fileobj=archive)
        try:
            yield from read_chunks(archive, chunk_bytes)
        except (MalformedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"error": str(error)}
