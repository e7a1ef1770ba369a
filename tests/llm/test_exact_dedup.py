"""Test exact deduplication against a brute-force reference, including frequent hash collisions."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length, xxhash64

from beatledger.llm import queries
from beatledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import assert_matches_corpus_sql, documents
from tests.support import assert_same_rows, collect_sorted_rows

LONG_TEXT = "word " * 300_000
ROWS = [
    *((doc_id, "hot") for doc_id in range(100, 400)),
    *enumerate(
        [
            None,
            "",
            " ",
            "a",
            "A",
            "a ",
            "b",
            "a",
            "é",
            "é",
            LONG_TEXT + "x",
            LONG_TEXT + "y",
        ]
    ),
    (12, LONG_TEXT + "x"),
    *[(20, "twice")] * 2,
    (20, "other"),
    (None, "b"),
    *[(None, "alone")] * 2,
]


def expected_dedup_rows() -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids in ids_by_text.values()
        for keep_id in [
            max((doc_id for doc_id in ids if doc_id is not None), default=None)
        ]
        for doc_id in ids
    ]


def test_marked_duplicates_match_brute_force(spark):
    assert_same_rows(
        collect_sorted_rows(mark_exact_duplicates(documents(spark, ROWS))),
        expected_dedup_rows(),
    )


def test_hash_collisions_and_salted_joins_preserve_results(spark, as_if_large):
    marked_df = mark_exact_duplicates(
        documents(spark, ROWS).repartition(7), salts=3, digest=length
    )
    assert_same_rows(collect_sorted_rows(marked_df), expected_dedup_rows())


@pytest.mark.parametrize("digest", [xxhash64, length])
def test_keeps_one_complete_row_per_text(spark, digest):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, digest=digest)
    assert deduped_df.columns == docs_df.columns
    rows = deduped_df.collect()
    assert sorted(row.text or "" for row in rows) == sorted(
        {text or "" for _, text in ROWS}
    )
    id_by_text = {row.text: row.doc_id for row in rows}
    assert [id_by_text[text] for text in ("hot", "", "b", "twice", "alone")] == [
        399,
        1,
        6,
        20,
        None,
    ]
    assert {row.digest for row in rows} == {"own digest"}


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_corpus_sql(
        queries.exact_dedup(spark, medium_dir), "exact_dedup", medium_dir
    )
