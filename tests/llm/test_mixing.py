"""Test source targets against hand-computed cases and check mixing schedule invariants."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from beatledger.llm import mixing, queries
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import query_corpus, documents, random_text, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def expected_redistributed_targets(sizes: dict, weight_pattern=(3, 1, 2)) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[rank % len(weight_pattern)]
        for rank, source in enumerate(sources)
    }
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            budget -= targets[source]
            del weights[source]


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    sources = rng.choices(["hot", "B", "a", "é", None, ""], [10, 3, 1, 2, 2, 1], k=300)
    rows = [
        (n, random_text(rng, rng.randint(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "a"),
        (901, " \t\n", "blank"),
        (None, "no id", "B"),
        (902, "x " * 9000, "B"),
    ]
    return [*rows, *edge_cases, rows[0]]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 25, "c": 65, "unweighted": 20}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    weights = [("a", 2.0), ("b", 1.0), ("b", 1.0), ("c", 1.0), ("absent", 5.0)]
    targets_df = mixing.compute_source_targets(
        mixing.measure_documents(documents(spark, rows)),
        create_small_dataframe(spark, weights, "source string, weight double"),
        share=1.0,
        max_epochs=2,
    )
    # Of 120 words, a would get 48 but is capped at 20; b would then get 66.7 but is capped at 50.
    expected = [
        ("a", 10, 20.0),
        ("b", 25, 50.0),
        ("c", 65, 50.0),
        ("unweighted", 20, 0.0),
    ]
    assert_same_rows(collect_sorted_rows(targets_df), expected)


def collect_schedule(docs_df, block_words: int) -> tuple[list, list]:
    sized_df = mixing.measure_documents(docs_df)
    targets_df = mixing.compute_source_targets(
        sized_df, mixing.assign_cyclic_weights(sized_df, (3, 1, 2)), 1.5, 2
    )
    pieces = (
        mixing.schedule_mix(sized_df, targets_df, block_words).drop("row").collect()
    )
    return targets_df.collect(), sorted(
        pieces, key=lambda piece: (piece.slot, piece.offset)
    )


@pytest.fixture(scope="module")
def schedule(spark):
    return collect_schedule(documents(spark, make_skewed_rows()), block_words=16)


def test_each_source_meets_its_target_word_count(schedule):
    targets, pieces = schedule
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in make_skewed_rows():
        sizes[source] += len(split_words(text))
    for piece in pieces:
        sampled_words[piece.source] += piece.words
    assert {row.source: row.source_size for row in targets} == sizes
    assert {row.source: row.target for row in targets} == pytest.approx(
        expected_redistributed_targets(sizes)
    )
    assert all(abs(sampled_words[row.source] - row.target) <= 0.5 for row in targets)


def test_every_schedule_prefix_approximates_target_proportions(schedule):
    slots = list({piece.slot: piece.source for piece in schedule[1]}.values())
    for source, count in Counter(slots).items():
        running_counts = enumerate(
            accumulate(other == source for other in slots), start=1
        )
        assert (
            max(
                abs(actual - length * count / len(slots))
                for length, actual in running_counts
            )
            < 5
        )


def test_each_source_is_scheduled_in_order_as_full_blocks(schedule):
    by_source = defaultdict(list)
    for piece in schedule[1]:
        by_source[piece.source].append(piece)
    for pieces in by_source.values():
        assert [piece.epoch for piece in pieces] == sorted(
            piece.epoch for piece in pieces
        )
        assert pieces[-1].epoch < 2
        for piece, next_piece in zip(pieces, pieces[1:]):
            assert next_piece.offset == (piece.offset + piece.words) % 16
            assert (
                next_piece.first_word == (piece.first_word + piece.words) % piece.size
            )


def test_schedule_is_independent_of_input_order_and_partitioning(
    spark, schedule, as_if_large
):
    recomputed = collect_schedule(
        documents(spark, make_skewed_rows()[::-1]).repartition(5), block_words=16
    )
    assert recomputed[1] == schedule[1]


def test_mix_emits_complete_rows_at_most_twice(spark):
    docs_df = documents(spark, [row for row in make_skewed_rows() if row[0] != 902])
    row_counts = Counter(mixing.mix_documents(docs_df, (3, 1, 2), 1.5, 2).collect())
    assert set(row_counts) <= set(docs_df.collect()) and set(row_counts.values()) == {
        1,
        2,
    }
    sizes, sampled_words = Counter(), Counter()
    for row in set(docs_df.collect()):
        sizes[row.source] += len(split_words(row.text))
        sampled_words[row.source] += len(split_words(row.text)) * row_counts[row]
    assert dict(sampled_words) == pytest.approx(
        expected_redistributed_targets(sizes), abs=31
    )


def test_mix_interleaves_input_sorted_by_source(spark):
    docs_df = documents(
        spark, [(n, "four words of text", "ab"[n // 200]) for n in range(400)]
    )
    mixed_rows = mixing.mix_documents(
        docs_df, (3, 1), share=0.5, block_words=4
    ).collect()
    running_counts = list(accumulate(row.source == "a" for row in mixed_rows))
    assert running_counts == pytest.approx(
        [0.75 * length for length in range(1, 201)], abs=2.5
    )


def test_corpus_without_words_returns_empty_mix(spark):
    assert mixing.mix_documents(
        documents(spark, [(1, None), (2, "", "a")]), (1,)
    ).isEmpty()


def test_query_meets_source_targets(spark, medium_dir):
    texts = query_corpus("SELECT doc_id, text FROM documents", medium_dir)
    rows = queries.source_mix(spark, medium_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text in texts
    )
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    assert {row.source: row.target for row in rows} == pytest.approx(
        expected_redistributed_targets(sizes)
    )
    assert dict(sampled_words) == pytest.approx(
        expected_redistributed_targets(sizes), abs=0.5
    )
