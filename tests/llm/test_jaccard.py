"""Test PartEnum signature guarantees and compare the Jaccard join with a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm import jaccard, queries
from beatledger.llm.jaccard import drop_near_duplicates, find_jaccard_components
from beatledger.llm.partenum import PartEnum
from beatledger.llm.shingles import compute_intersection_sizes, hash_shingles
from tests.llm.corpora import (
    ascii_lower,
    assert_matches_corpus_sql,
    documents,
    random_text,
    label_components,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_clusters(
    texts: list, width: int, threshold_pct: int
) -> list[tuple]:
    sets = [reference_shingles(text, width) for text in texts]
    adjacency = {doc_id: set() for doc_id in range(len(sets))}
    for a, b in combinations(adjacency, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    component_ids = label_components(adjacency)
    return [(n, len(sets[n]), component_ids[n], len(adjacency[n])) for n in adjacency]


def make_edge_case_texts() -> list:
    """Generate many near-duplicates, similarity chains, boilerplate and sizes near band limits."""
    rng = random.Random(5)

    def apply_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = random_text(rng, rng.randint(0, 2))
        return " ".join(words)

    base_text = random_text(rng, 160)
    boilerplate = random_text(rng, 90)
    long_text = random_text(rng, 20_000)
    prefix_words = random_text(rng, 130).split()
    texts = [
        *(apply_edits(base_text, rng.randint(0, 7)) for _ in range(170)),
        *(f"{boilerplate} {random_text(rng, rng.randint(0, 40))}" for _ in range(60)),
        *(" ".join(prefix_words[:size]) for size in range(1, 130, 2)),
        *(
            apply_edits(text, n)
            for text in [random_text(rng, 70) for _ in range(40)]
            for n in (0, 1, 2)
        ),
        *(
            long_text,
            apply_edits(long_text, 300),
            apply_edits(long_text, 450),
            long_text[: len(long_text) // 2],
        ),
        *(None, None, "", " \n", "Two words", "two\tWORDS ", "É", "é", "a b", "a b"),
        *("la " * repeats for repeats in (1, 2, 3, 5, 500)),
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=400, deadline=None)
@given(
    shared=st.integers(1, 400),
    percent=st.sampled_from([30, 50, 80, 90, 97, 100]),
    parts=st.integers(1, 4),
    split=st.floats(0, 1),
    seed=st.integers(0, 10**6),
)
def test_sets_at_threshold_share_enough_signatures(shared, percent, parts, split, seed):
    scheme = PartEnum(Fraction(percent, 100), parts, surplus=1)
    union = np.random.default_rng(seed).integers(
        2**64, size=100 * shared // percent, dtype="u8"
    )
    num_left_only = round(split * (len(union) - shared))
    sets = union[: num_left_only + shared], union[num_left_only:]
    band = scheme.bands(min(map(len, sets)))[-1]
    signature_sets = [set(scheme.signatures(members, band)) for members in sets]
    assert signature_sets[0] & signature_sets[1]
    for members, signatures, other_signatures in zip(
        sets, signature_sets, signature_sets[::-1]
    ):
        assert band in scheme.bands(len(members))
        assert (
            len(signatures - other_signatures)
            <= scheme.unshared(len(members), band)
            < len(signatures)
        )


@given(st.text("aB \t\x0b\x1cé", max_size=30), st.integers(1, 5))
def test_shingle_count_matches_reference(text, width):
    assert len(hash_shingles(text.encode(), width)) == len(
        reference_shingles(text, width)
    )


@given(st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=30))
def test_intersection_sizes_are_exact(sets):
    sizes = compute_intersection_sizes(
        [np.array(sorted(members), np.uint64) for members in sets]
    )
    assert all(
        sizes[a, b] == len(sets[a] & sets[b])
        for a, b in combinations(range(len(sets)), 2)
    )


def test_join_matches_brute_force(spark):
    texts = make_edge_case_texts()
    result_df = find_jaccard_components(documents(spark, enumerate(texts)), 3, 0.9)
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(texts, 3, 90)


def test_small_blocks_and_salted_joins_preserve_results(spark, as_if_large):
    texts = make_edge_case_texts()
    result_df = find_jaccard_components(
        documents(spark, enumerate(texts)), block_sets=16
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(texts, 5, 80)


def test_components_match_brute_force_without_link_counting(spark):
    texts = make_edge_case_texts()
    docs_df = documents(spark, enumerate(texts))
    result_df = find_jaccard_components(
        docs_df, 3, 0.9, count_links=False, block_sets=16
    )
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_jaccard_clusters(texts, 3, 90)
    ]


def test_large_near_duplicate_cluster_has_bounded_row_replication(spark, monkeypatch):
    map_groups, row_counts = jaccard.map_groups, []

    def spy_map_groups(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    words = random_text(random.Random(2), 150).split()
    texts = [
        " ".join([*words[: n % 150], f"serial{n}", *words[n % 150 :]])
        for n in range(3000)
    ]
    docs_df = documents(spark, enumerate(texts))
    result_df = find_jaccard_components(
        docs_df, 3, 0.9, count_links=False, block_sets=64
    )
    assert [row.component_id for row in result_df.collect()] == [0] * len(texts)
    assert sum(row_counts) <= 3 * len(texts)


def test_keeps_one_complete_row_per_component(spark):
    text = random_text(random.Random(1), 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, None),
    ]
    docs_df = documents(spark, [*rows, (5, "one version"), (5, "another version")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in deduped_df.collect()} == dict(
        [*rows[1:], (5, "one version")]
    )
    assert deduped_df.count() == 5


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        find_jaccard_components(documents(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_corpus_sql(
        queries.jaccard_join(spark, medium_dir), "jaccard_join", medium_dir
    )
