"""Test cover tree invariants and compare the similarity join with a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest

from beatledger.llm import queries
from beatledger.llm.cover_tree import build_tree, normalize_vectors, find_linked_ranges
from beatledger.llm.embedding_dedup import find_embedding_components
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    label_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def embeddings(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def make_clustered_vectors(dimensions: int, count: int, seed: int = 0) -> np.ndarray:
    """Generate clustered vectors with varying noise, from exact and scaled copies to outliers."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[
        rng.choice(12, count, p=[0.45] + [0.05] * 11)
    ]
    noise = rng.normal(size=centres.shape) * rng.choice(
        [0, 1e-9, 0.02, 0.3, 0.4, 5], (count, 1)
    )
    return (centres + noise) * rng.choice([1, 1, 3], (count, 1))


def brute_force_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    adjacency = {
        n: set(np.flatnonzero(row).tolist()) - {n} for n, row in enumerate(is_similar)
    }
    component_ids = label_components(adjacency)
    return [
        (n, len(adjacency[n]), component_ids[n], component_ids[n] == n)
        for n in adjacency
    ]


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = make_clustered_vectors(4, 500)
    order, tree = build_tree(vectors)
    assert sorted(order) == list(range(500))
    unit_vectors = normalize_vectors(vectors[order])
    for node, (start, end, radius) in enumerate(
        zip(tree.starts, tree.ends, tree.radii)
    ):
        assert (
            np.linalg.norm(unit_vectors[start:end] - unit_vectors[start], axis=1).max()
            <= radius + 1e-7
        )
        children = np.arange(*tree.children[node : node + 2])
        if end - start > 1:
            assert [start, *tree.ends[children]] == [*tree.starts[children], end]
        if radius > 1e-4:
            scale = 2.0 ** (math.ceil(math.log2(radius)) - 1)
            assert tree.radii[children].max() <= scale + 1e-7
            centre_pairs = combinations(unit_vectors[tree.starts[children]], 2)
            assert all(math.dist(*pair) > scale - 1e-7 for pair in centre_pairs)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.999])
def test_traversal_finds_every_pair_exactly_once(dimensions, threshold):
    sides = np.split(make_clustered_vectors(dimensions, 1100), [500])
    orders, trees = zip(*map(build_tree, sides))
    sides = tuple(side[order] for side, order in zip(sides, orders))
    pair_counts = np.zeros((500, 600), int)
    for ranges in find_linked_ranges(trees, sides, threshold):
        for row_start, row_end, col_start, col_end in zip(*ranges):
            pair_counts[row_start:row_end, col_start:col_end] += 1
    assert np.array_equal(
        pair_counts,
        normalize_vectors(sides[0]) @ normalize_vectors(sides[1]).T >= threshold,
    )


@pytest.mark.parametrize("dimensions", [3, 64, 1536])
@pytest.mark.parametrize("threshold", [0.9, 0.999999])
def test_pairs_within_float32_error_of_threshold_are_classified_correctly(
    dimensions, threshold
):
    rng = np.random.default_rng(2)
    anchors, orthogonal = (
        normalize_vectors(rng.normal(size=(200, dimensions))) for _ in range(2)
    )
    orthogonal = normalize_vectors(
        orthogonal - anchors * (anchors * orthogonal).sum(1, keepdims=True)
    )
    cosines = threshold + rng.choice([-1e-11, 1e-11], (200, 1))
    sides = anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal
    orders, trees = zip(*map(build_tree, sides))
    sides = tuple(side[order] for side, order in zip(sides, orders))
    pair_counts = np.zeros((200, 200), int)
    for ranges in find_linked_ranges(trees, sides, threshold):
        for row_start, row_end, col_start, col_end in zip(*ranges):
            pair_counts[row_start:row_end, col_start:col_end] += 1
    assert np.array_equal(pair_counts, sides[0] @ sides[1].T >= threshold)


def test_tight_cluster_matches_without_enumerating_pairs():
    vectors = 1 + 0.01 * np.random.default_rng(0).normal(size=(1000, 16))
    order, tree = build_tree(vectors)
    range_batches = find_linked_ranges((tree, tree), (vectors[order],) * 2, 0.9)
    assert sum(len(ranges[0]) for ranges in range_batches) == 1


def test_join_matches_brute_force(spark):
    vectors = make_clustered_vectors(24, 900)
    result_df = find_embedding_components(
        embeddings(spark, enumerate(vectors.tolist())), cell_vectors=150
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors, 0.9)


def test_join_matches_brute_force_for_cluster_near_threshold(spark):
    vectors = 1 + 0.33 * np.random.default_rng(1).normal(size=(1200, 64))
    result_df = find_embedding_components(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors, 0.9)


def test_multilevel_cells_and_salted_joins_preserve_results(spark, as_if_large):
    vectors = make_clustered_vectors(3, 400)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_components(
        embeddings_df, 0.999, cell_vectors=16, branches=5
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors, 0.999)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1, 0],
        [math.inf, 1, 0],
    ]
    huge, tiny = 2.0**600, 2.0**-600
    at_threshold = [[3.0, 1.0, 0.0], [3 * huge, 0.0, huge], [3 * tiny, -tiny, 0.0]]
    vectors = [*at_threshold, [3.0, 1.0], *invalid_vectors, *invalid_vectors]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, vectors[0])]
    assert_same_rows(
        collect_sorted_rows(find_embedding_components(embeddings(spark, rows))),
        [
            *(
                (0, 1, 0, True),
                (1, 2, 0, False),
                (2, 1, 0, False),
                (None, 0, None, True),
            ),
            *((vec_id, 0, vec_id, True) for vec_id in range(3, len(vectors))),
        ],
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.embedding_dedup(spark, medium_dir)
    assert_matches_corpus_sql(result_df, "embedding_dedup", medium_dir)
