"""Store web pages as WARC 1.1 archives, and fetch them by URL through a capture index.

Each record is a separate gzip member, so it can be read by byte range. Duplicate payloads are stored
as small revisit records. The index (see ``capture_index``) maps each record's SURT key to its
location and, for revisits, to the location of the original record that holds the payload.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    length,
    lit,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.arrays import Batches, iter_rows, split_batches
from ordermill.llm.capture_index import look_up, write_index
from ordermill.llm.frames import materialise
from ordermill.llm.members import MemberReader, MemberWriter
from ordermill.llm.urls import to_target_uri, to_surt_key
from ordermill.operators.joins import lookup_join
from ordermill.sources.folders import exists, resolve_uri

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_FILE_BYTES = 1 << 30
_MAX_FILE_RECORDS = 200_000
_OUTPUT_BATCH_BYTES = 2 << 20

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_WRITTEN_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("uri", pa.string()),
        ("digest", pa.string()),
        ("is_revisit", pa.bool_()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("file", pa.string()),
    ]
)
_FETCHED_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("uri", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


class _Page(NamedTuple):
    page_id: int | None
    uri: str
    payload: bytes
    digest: str
    first_id: int | None
    first_uri: str | None

    @property
    def is_revisit(self) -> bool:
        return (
            None not in (self.page_id, self.first_id) and self.first_id < self.page_id
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    block_lines: int = 512,
) -> None:
    """Write one WARC record per row, plus an index, to a new ``folder`` shared by all executors.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the others as revisits. All records are timestamped with
    ``captured_at``, which defaults to the current time.

    Null HTML is stored as an empty payload. A null or empty URL is stored as ``about:blank``, and
    whitespace in URLs is percent-encoded. Duplicate rows each get a record of the same type, and
    rows with a null id are always responses. Other columns are ignored, pages may have any length,
    and empty input produces an empty archive.
    """
    if exists(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already")
    normalised = pages.select(
        col(id_col).cast("long").alias("page_id"),
        to_target_uri(col(url_col).cast("string")).alias("uri"),
        coalesce(col(html_col).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = materialise(
        _find_revisit_originals(normalised, min_revisit_bytes), "originals"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_files,
        folder=resolve_uri(pages.sparkSession, f"{folder}/warc"),
        date=date,
    )
    written = lookup_join(normalised, originals, "digest").mapInArrow(
        write_fn, from_arrow_schema(_WRITTEN_SCHEMA)
    )
    index_entries = materialise(
        _build_index_entries(materialise(written, "records")), "captures"
    )
    write_index(index_entries, f"{folder}/index", block_lines)


def fetch_pages(urls: DataFrame, folder: str, *, url_col: str = "url") -> DataFrame:
    """Fetch the archived records whose SURT key matches any of ``urls``, returning each record once.

    Returns ``page_id``, ``uri``, ``record_type``, ``refers_to`` (the original page id for revisits),
    and the full ``payload`` with its SHA-256 ``payload_digest``. A digest mismatch fails the job.
    Unknown URLs produce no rows, and a null URL matches the pages stored without a URL.
    """
    uris = urls.select(to_target_uri(col(url_col).cast("string")).alias("uri"))
    index_entries = look_up(
        uris.select(to_surt_key(col("uri")).alias("key")), f"{folder}/index"
    )
    value = from_json("value", f"record {_LOCATION_TYPE}, original {_LOCATION_TYPE}")
    locations = index_entries.select(value.alias("value")).select(
        "value.record.*", "value.original"
    )
    offset_bucket = floor(col("offset") / _OUTPUT_BATCH_BYTES)
    sorted_locations = locations.repartition(
        "file", offset_bucket
    ).sortWithinPartitions("file", "offset")
    read_fn = partial(
        _read_records, folder=resolve_uri(urls.sparkSession, f"{folder}/warc")
    )
    return sorted_locations.mapInArrow(read_fn, from_arrow_schema(_FETCHED_SCHEMA))


def _find_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the page with the smallest id for each duplicated payload of at least ``min_bytes``."""
    eligible = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digest_groups = eligible.groupBy("digest").agg(
        F.min(struct("page_id", "uri")).alias("first"),
        F.max("page_id").alias("last_id"),
    )
    duplicate_groups = digest_groups.where("first.page_id < last_id")
    return duplicate_groups.selectExpr(
        "digest", "first.page_id AS first_id", "first.uri AS first_uri"
    )


def _build_index_entries(written: DataFrame) -> DataFrame:
    """Build a key-value index entry for each written record."""
    records = written.withColumn("record", struct("file", "offset", "length"))
    responses = records.where("NOT is_revisit")
    revisits = records.where("is_revisit")
    referenced_responses = responses.where("page_id IS NOT NULL").join(
        revisits, "digest", "left_semi"
    )
    originals = referenced_responses.groupBy("digest").agg(
        F.min("record").alias("original")
    )
    resolved = lookup_join(revisits, originals, "digest").unionByName(responses, True)
    return resolved.select(
        to_surt_key(col("uri")).alias("key"),
        to_json(struct("record", "original")).alias("value"),
    )


def _write_files(batches: Batches, folder: str, date: str) -> Batches:
    pages = map(_Page._make, iter_rows(split_batches(batches, "payload")))
    for first_page in pages:
        with MemberWriter(folder) as writer:
            writer.append(_build_warcinfo_record(date))
            written = []
            for page in chain([first_page], pages):
                location = writer.append(_build_page_record(page, date))
                written.append(
                    (page.page_id, page.uri, page.digest, page.is_revisit, *location)
                )
                if writer.size >= _MAX_FILE_BYTES or len(written) >= _MAX_FILE_RECORDS:
                    break
            file_names = [writer.publish(".warc.gz")] * len(written)
        yield pa.record_batch(
            [*zip(*written, strict=True), file_names], schema=_WRITTEN_SCHEMA
        )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(parts)).urn}>"


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join((header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR))


def _build_warcinfo_record(date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file.

    The record id depends on the partition id, so partitions with identical rows produce distinct files.
    """
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, TaskContext.get().partitionId()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: ordermill\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: _Page, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page.is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, page.page_id, page.uri, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    if not page.is_revisit:
        return _serialize_record(fields, http_header + page.payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            date, page.first_id, page.first_uri, page.digest
        ),
        "WARC-Refers-To-Target-URI": page.first_uri,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields, http_header)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP payload."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return (
        fields,
        body[: int(fields["Content-Length"])].partition(_HEADER_TERMINATOR)[2],
    )


def _fetch_records(locations: Iterator[tuple], reader: MemberReader) -> Iterator[tuple]:
    for *location, original_location in locations:
        fields, payload = _parse_record(reader.read(*location))
        refers_to = None
        if fields["WARC-Type"] == "revisit":
            original_fields, payload = _parse_record(
                reader.read(*original_location.values())
            )
            refers_to = int(original_fields["WARC-Page-ID"])
        digest = hashlib.sha256(payload).hexdigest()
        if fields["WARC-Payload-Digest"] != f"sha256:{digest}":
            raise ValueError(f"the record at {location} does not match its digest")
        page_id = int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
        yield page_id, fields["WARC-Target-URI"], fields[
            "WARC-Type"
        ], refers_to, digest, payload


def _read_records(batches: Batches, folder: str) -> Batches:
    buffered_rows, buffered_bytes = [], 0
    with MemberReader(folder) as reader:
        for row in _fetch_records(iter_rows(batches), reader):
            buffered_rows.append(row)
            buffered_bytes += len(row[1]) + len(row[-1])
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*buffered_rows, strict=True)), schema=_FETCHED_SCHEMA
                )
                buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(
            list(zip(*buffered_rows, strict=True)), schema=_FETCHED_SCHEMA
        )
