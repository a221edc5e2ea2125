"""Round-trip tests for WARC archives, with file formats verified by an independent reader."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest

from ordermill.llm.members import MemberWriter
from ordermill.llm.queries import archive_round_trip
from ordermill.llm.urls import to_target_uri, to_surt_key
from ordermill.llm.warc import fetch_pages, write_archive
from tests.llm.support import PAGES_SCHEMA, run_reference_sql, table, normalize_rows
from tests.support import assert_same_rows

# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 9
ROWS = [
    (5, "http://a.example/tricky", WARC_LIKE_PAYLOAD),
    (3, "http://b.example/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (3, "http://b.example/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (None, "http://c.example/é ", WARC_LIKE_PAYLOAD),
    (6, None, None),
    (7, "", ""),
    (8, "no url", "x" * 99),
    (9, "no url", "x" * 99),
    (10, "http://d.example/?b=2&a=1", "é" * 50),
    (11, "HTTPS://www.d.example:443/?a=1&b=2#top", "é" * 50),
    (12, "http://e.example/long", "long " * 700_000),
    *((key, "http://hot.example/", "hot " * 50) for key in range(100, 160)),
    *(
        (key, f"http://f.example/{key}", f"<p>{key}</p>" * 20)
        for key in range(200, 300)
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "the team's crawl"
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    write_archive(
        table(spark, PAGES_SCHEMA, ROWS),
        str(archive_dir),
        captured_at=captured_at,
        block_lines=7,
    )
    return archive_dir


def test_round_trip_preserves_all_pages(spark, archive):
    revisit_to_original = {5: 3, 11: 10} | dict.fromkeys(range(101, 160), 100)
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in revisit_to_original else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (page_id, record_type, revisit_to_original.get(page_id), digest, payload)
        )
    fetched_df = fetch_pages(table(spark, PAGES_SCHEMA, ROWS), str(archive)).drop("uri")
    assert normalize_rows(fetched_df) == normalize_rows(expected)


@pytest.mark.parametrize(
    ("urls", "page_ids"),
    [
        (
            [
                "http://f.example/250",
                "http://f.example/25",
                "http://aaa.a/",
                "http://zzz.z/",
            ],
            [250],
        ),
        (["d.example?a=1&b=2"], [10, 11]),
        (["http://hot.example"], range(100, 160)),
    ],
)
def test_url_lookup_returns_only_matching_captures(spark, archive, urls, page_ids):
    fetched_df = fetch_pages(table(spark, "url string", zip(urls)), str(archive))
    assert normalize_rows(fetched_df.select("page_id")) == normalize_rows(zip(page_ids))


def test_writes_valid_warc_files_and_sorted_indexes(archive):
    records = []
    for path in archive.glob("warc/*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line[:-2].split(b": ", 1) for line in iter(file.readline, b"\r\n")
                )
                file.read(int(headers[b"Content-Length"]))
                assert file.read(4) == b"\r\n\r\n"
                records.append(headers)
    assert sum(record[b"WARC-Type"] != b"warcinfo" for record in records) == len(ROWS)
    assert {record[b"WARC-Date"] for record in records} == {b"2024-05-06T00:00:00Z"}
    response_ids = {
        record[b"WARC-Record-ID"]
        for record in records
        if record[b"WARC-Type"] == b"response"
    }
    assert {
        record[b"WARC-Refers-To"]
        for record in records
        if record[b"WARC-Type"] == b"revisit"
    } <= response_ids
    for path in archive.glob("index/*.cdx.gz"):
        keys = re.findall(
            rb"^(\S+) \{", gzip.decompress(path.read_bytes()), re.MULTILINE
        )
        assert keys and keys == sorted(keys)


def test_lookup_handles_key_spanning_index_files(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pages_df = table(spark, PAGES_SCHEMA, ROWS[11:])
    archive_dir = tmp_path / "crawl"
    write_archive(pages_df, archive_dir.as_uri(), block_lines=4)
    assert len(list(archive_dir.glob("index/*.cdx.gz"))) > 4
    fetched_df = fetch_pages(pages_df, archive_dir.as_uri())
    assert normalize_rows(fetched_df.select("page_id")) == normalize_rows(
        pages_df.select("page_id")
    )


def test_converts_urls_to_surt_keys(spark):
    expected = {
        "https://User@WWW.Example.org:8080/A b?z=1&a=2#x": "org,example:8080)/a%20b?a=2&z=1",
        "http://blog.example.org:80": "org,example,blog)/",
        "http://[::1]/x?": "[::1])/x",
    }
    urls_df = table(spark, "url string", zip(expected))
    assert (
        dict(
            normalize_rows(
                urls_df.select("url", to_surt_key(to_target_uri(urls_df.url)))
            )
        )
        == expected
    )


def test_failed_and_retried_tasks_leave_one_file(tmp_path):
    with pytest.raises(RuntimeError), MemberWriter(str(tmp_path)) as writer:
        writer.append(b"half")
        raise RuntimeError("injected failure")
    for _ in range(2):
        with MemberWriter(str(tmp_path)) as writer:
            writer.append(b"whole")
            filename = writer.publish(".gz")
    assert [path.name for path in tmp_path.iterdir()] == [filename]


def test_rejects_overwriting_existing_archive(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(table(spark, PAGES_SCHEMA, []), str(archive))


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_same_rows(
        archive_round_trip(spark, corpus), run_reference_sql("archive_records", corpus)
    )


def test_empty_archive_returns_no_pages(spark, tmp_path):
    write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path / "crawl"))
    assert fetch_pages(
        table(spark, PAGES_SCHEMA, ROWS[:1]), str(tmp_path / "crawl")
    ).isEmpty()
