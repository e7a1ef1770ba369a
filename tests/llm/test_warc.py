"""Test WARC round trips, and the merged index against a reference sort. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from beatledger.llm import queries
from beatledger.llm.capture_index import build_capture_index, merge_runs
from beatledger.llm.warc import read_archives, restore_pages, write_archives
from beatledger.llm.warc_records import decode_archive, encode_record, url_key
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import query_corpus, random_text, with_clashing_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string, seen timestamp"
NOON = "2024-05-01T12:00:00Z"


def crawl() -> list[tuple]:
    rng = random.Random(19)
    urls = ["https://www.example.com/"] * 30 + [
        f"http://é{n}.example.org/a" for n in range(30)
    ]
    bodies = ["é" * 500, "x" * 999, "WARC/1.1\r\n\r\n\x00\n" * 100]
    pages = [
        (
            page_id,
            rng.choice(urls),
            rng.choice([*bodies, random_text(rng, 300)]),
            datetime(2024, 1, rng.randint(1, 5), tzinfo=UTC),
        )
        for page_id in range(400)
    ]
    edge_cases = [
        (500, None, None),
        (501, "a b\r\nWARC-Type: x", ""),
        (None, "x", bodies[0]),
    ]
    return [*pages, *edge_cases, *[(502, "x", "long " * 400_000)] * 2]


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(p for p in payloads if p[0] is not None)
    }
    return [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        for page_id, payload in payloads
        for is_revisit in [len(payload) >= 1000 and canonical_ids[payload] != page_id]
        for type_and_ref in [
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        ]
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("crawl") / "archives")
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, crawl(), PAGE_SCHEMA)
    )
    write_archives(pages_df, archive_dir, captured_at="seen", records_per_archive=30)
    return archive_dir


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls():
    assert (
        url_key("HTTPS://me@www.Example.com:443/A?b=2&a=1#top")
        == "com,example)/a?a=1&b=2"
    )
    assert url_key("http://blog.example.com:81") == "com,example,blog:81)/"
    assert url_key("not a URL") == "not a url"


def test_large_record_ends_with_zero_byte():
    payload = b"a" * (1 << 24)
    record = encode_record(1, "x", NOON, payload, None)
    assert record.endswith(b"\0")
    assert [capture.payload == payload for capture in decode_archive(record * 2)] == [
        True
    ] * 2


def test_corrupt_records_raise_value_error():
    # Deliberately truncate, partially overwrite or replace the record.
    record = encode_record(1, "x", NOON, b"page", None)
    for corrupted in (
        record[:-3],
        record[:30] + b"??" + record[32:],
        gzip.compress(b"text"),
    ):
        with pytest.raises(ValueError):
            list(decode_archive(corrupted))


def test_archives_are_valid_gzip_and_contain_all_pages(spark, archives):
    files = list(Path(archives).glob("*.warc.gz"))
    assert len(files) > 10
    for file in files:
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
    records = read_archives(spark, archives).collect()
    payloads = {
        row.page_id: row.payload for row in records if row.record_type == "response"
    }
    restored = [
        (row.page_id, payloads[row.refers_to or row.page_id].decode())
        for row in records
    ]
    assert Counter(restored) == Counter((page[0], page[2] or "") for page in crawl())
    urls = {row.page_id: row.url for row in records}
    assert (urls[500], urls[501]) == ("about:blank", "a%20b%0D%0AWARC-Type:%20x")


def test_index_is_globally_sorted_when_url_spans_range_partitions(
    spark, archives, as_if_large
):
    index = (
        build_capture_index(spark, archives, range_entries=20)
        .orderBy("position")
        .collect()
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert_same_rows(
        [tuple(row[c] for c in columns) for row in index], expected_records(crawl())
    )
    sort_keys = [(row.url_key, row.captured_at, row.page_id or 0) for row in index]
    assert sort_keys == sorted(sort_keys)
    assert {key[1][:10] for key in sort_keys} == {
        "1970-01-01",
        *(f"2024-01-0{n}" for n in range(1, 6)),
    }
    visit_counts = Counter()
    for position, row in enumerate(index):
        assert (row.position, row.visit) == (position, visit_counts[row.url_key])
        visit_counts[row.url_key] += 1
        gzip_member = Path(archives, row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert next(decode_archive(gzip_member))[:3] == (
            row.page_id,
            row.url,
            row.captured_at,
        )


def test_rejects_incomplete_input_and_existing_output_directories(
    spark, archives, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archives(create_small_dataframe(spark, [], PAGE_SCHEMA), archives)


def test_query_returns_every_page(spark, medium_dir):
    pages = query_corpus("SELECT page_id, url, html FROM pages", medium_dir)
    rows = queries.warc_round_trip(spark, medium_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected_records(pages))


def test_restore_pages_recovers_all_payloads_including_revisits(
    spark, archives, as_if_large
):
    restored = restore_pages(spark, archives).collect()
    assert any(row.record_type == "revisit" for row in restored)
    assert Counter((row.page_id, bytes(row.payload)) for row in restored) == Counter(
        (page[0], (page[2] or "").encode()) for page in crawl()
    )
