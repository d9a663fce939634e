import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_micros

from tabselect.llm.capture_index import (
    get_capture_history,
    merge_order,
    url_key,
    write_capture_index,
)
from tabselect.llm.warc import fetch_records, read_archives, write_archives
from tabselect.operators import joins
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, fail_first_attempt, rows_by_key, values
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, with_conflicting_columns

START = datetime(2021, 3, 4, 5, 6, 7, 890, UTC)
# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def pages_table(spark, rows):
    schema = "page_id long, url string, html string, at timestamp"
    return with_conflicting_columns(
        create_small_table(spark, rows, schema).repartition(3)
    )


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    payloads = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        random_prose(rng, 300_000),
        *["é" * 500, "x" * 999] * 3,
        *["y" * 5_000] * 200,
    ]
    payloads += [random_prose(rng, 200) for _ in range(200)]
    urls = [
        "https://www.example.org/hot",
        "http://example.org/hot/#top",
        "http://a.example.net/?b",
        None,
        "x y\r\nz",
    ]
    return [
        (
            i - 50,
            rng.choice([*urls, f"http://example.com/{i}"]),
            html,
            START + timedelta(i % 9),
        )
        for i, html in enumerate(rng.sample(payloads, len(payloads)))
    ]


@pytest.fixture(scope="module")
def crawl(spark, pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "crawl 100%")
    write_archives(
        fail_first_attempt(pages_table(spark, pages)),
        path,
        fetched_at="at",
        archive_bytes=20_000,
    )
    return path


def expected_records(pages) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html, _ in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    rows = []
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1_000 and max_id_by_payload[payload] != page_id
        record = (
            ("revisit", max_id_by_payload[payload], None)
            if is_revisit
            else ("response", None, payload)
        )
        rows.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record))
    return rows


def collect_records(captures_df):
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return captures_df.select(*columns).collect()


def test_pages_round_trip_as_response_and_revisit_records(spark, crawl, pages):
    captures_df = read_archives(spark, crawl)
    assert_same_rows(collect_records(captures_df), expected_records(pages))
    fetched_at_micros = rows_by_key(
        captures_df.select("page_id", unix_micros("fetched_at").alias("at")),
        "page_id",
        "at",
    )
    assert fetched_at_micros == {
        page_id: round(fetched_at.timestamp() * 1e6)
        for page_id, *_, fetched_at in pages
    }
    assert {"about:blank", "x%20y%0D%0Az"} < set(values(captures_df, "url"))


def test_deduplicates_skewed_payloads_with_broadcast_disabled(
    spark, monkeypatch, pages, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    write_archives(pages_table(spark, pages), str(tmp_path / "crawl"))
    assert_same_rows(
        collect_records(read_archives(spark, str(tmp_path / "crawl"))),
        expected_records(pages),
    )


def test_records_are_warc_gzip_members_and_revisits_reference_their_response(
    spark, crawl
):
    headers_by_page = {}
    for row in read_archives(spark, crawl, payloads=False).collect():
        gzip_member = Path(crawl, "archives", row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers_by_page[row.page_id] = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(headers_by_page[row.page_id]["Content-Length"]) :]
            == b"\r\n\r\n"
        )
    revisits = [
        headers
        for headers in headers_by_page.values()
        if headers["WARC-Type"] == "revisit"
    ]
    assert (
        len(revisits) == 201
        and len(list(Path(crawl, "archives").glob("*.warc.gz"))) > 3
    )
    for revisit in revisits:
        assert (
            revisit["WARC-Refers-To"]
            == headers_by_page[int(revisit["WARC-Refers-To-Page-ID"])]["WARC-Record-ID"]
        )


def test_index_is_globally_sorted_and_numbers_captures_per_url_key(
    spark, crawl, pages, tmp_path
):
    captures_df = read_archives(spark, crawl, payloads=False)
    index_df = write_capture_index(
        with_conflicting_columns(captures_df), str(tmp_path / "index"), 30
    )
    stored_rows = [
        row
        for part_file in sorted((tmp_path / "index").glob("part-*"))
        for row in pq.read_table(part_file).to_pylist()
    ]
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row["url_key"], row["fetched_at"], row["page_id"])
    )
    assert [row["position"] for row in stored_rows] == list(range(len(pages)))
    capture_counts = Counter()
    for row in stored_rows:
        capture_counts[row["url_key"]] += 1
        assert row["capture_no"] == capture_counts[row["url_key"]]

    history_df = get_capture_history(index_df, "HTTP://example.org:80/hot")
    assert history_df.count() == capture_counts["org,example)/hot"] > 100
    assert (
        max(
            pq.read_metadata(part_file.removeprefix("file:")).num_rows
            for part_file in index_df.inputFiles()
        )
        < 60
    )
    history_page_ids = set(values(history_df, "page_id"))
    expected = [row for row in expected_records(pages) if row[0] in history_page_ids]
    assert_same_rows(collect_records(fetch_records(history_df, crawl)), expected)


def test_writes_one_record_per_row_including_duplicates_and_null_ids(spark, tmp_path):
    rows = [(page_id, "u", "z" * 1_000, None) for page_id in (1, 1, 2, 2, None)]
    write_archives(pages_table(spark, rows), str(tmp_path / "crawl"), fetched_at="at")
    index_df = write_capture_index(
        read_archives(spark, str(tmp_path / "crawl")), str(tmp_path / "index")
    )
    expected = [(None, None, 1), (1, 2, 2), (1, 2, 3), (2, None, 4), (2, None, 5)]
    assert_same_rows(
        index_df.select("page_id", "refers_to", "capture_no").collect(), expected
    )


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    assert (
        write_archives(pages_table(spark, []), str(tmp_path / "crawl")).collect() == []
    )
    assert (
        write_capture_index(
            read_archives(spark, str(tmp_path / "crawl")), str(tmp_path / "index")
        ).collect()
        == []
    )


def test_reading_truncated_archive_raises(spark, tmp_path):
    write_archives(
        pages_table(spark, [(1, "u", "text", None)]), str(tmp_path / "crawl")
    )
    (archive,) = (tmp_path / "crawl" / "archives").iterdir()
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(spark, str(tmp_path / "crawl")).collect()


def test_url_keys(spark):
    expected = {
        "https://www.Example.org/a/?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "https://example.org:443/a b": "org,example)/a%20b",
        "example.org?q": "org,example)/?q",
        None: ")/",
    }
    keys_df = create_small_table(spark, zip(expected), "url string").withColumn(
        "key", url_key(col("url"))
    )
    assert rows_by_key(keys_df, "url", "key") == expected


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=13))
def test_loser_tree_merge_matches_stable_sort(sorted_runs):
    keys = [key for run in sorted_runs for key in run]
    assert list(merge_order(sorted_runs)) == sorted(
        range(len(keys)), key=keys.__getitem__
    )
