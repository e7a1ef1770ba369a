"""Tests comparing the skew-handling operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from beatledger.operators.components import connected_components
from beatledger.operators.ordered import (
    SLICE_COLUMN,
    running_totals,
    scan_groups,
    slice_groups,
    slice_table,
)
from beatledger.plans.hints import BROADCAST_BYTES_SETTING, fits_broadcast
from beatledger.plans.skew import find_hot_keys, salted_join
from beatledger.session import session_settings
from beatledger.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows


def make_skewed_rows(num_rows: int = 600) -> list[tuple]:
    """Generate (key, position, value) rows, about half on one hot key, with mostly null values."""
    rng = random.Random(11)
    return [
        (
            rng.choice(["hot", f"k{rng.randrange(200)}"]),
            position,
            rng.randrange(-9, 9) if rng.random() < 0.04 else None,
        )
        for position in rng.sample(range(num_rows), num_rows)
    ]


@pytest.fixture
def skewed(spark):
    return create_small_dataframe(
        spark, make_skewed_rows(), "key string, place int, value int"
    )


@pytest.mark.usefixtures("as_if_large")
def test_scan_propagates_running_totals_and_fill_values_across_slices(skewed):
    sliced_df = slice_groups(skewed, ["key"], ["place"])
    assert sliced_df.select(SLICE_COLUMN).dropna().distinct().count() >= 3
    result_df = scan_groups(
        sliced_df,
        ["key"],
        ["place"],
        totals={"total": col("value")},
        before={"earlier": "value"},
        after={"later": "value"},
    )

    def get_first_non_null(values):
        return next((value for value in values if value is not None), None)

    expected = []
    for _, group in groupby(sorted(make_skewed_rows()), key=lambda row: row[0]):
        _, positions, values = zip(*group)
        totals = accumulate(value or 0 for value in values)
        for i, (position, total) in enumerate(zip(positions, totals)):
            fill_values = get_first_non_null(reversed(values[:i])), get_first_non_null(
                values[i + 1 :]
            )
            expected.append((position, total, *fill_values))
    assert collect_sorted_rows(
        result_df.select("place", "total", "earlier", "later")
    ) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_follow_global_sort_order(skewed):
    order_by = [desc("place")]
    result_df = running_totals(
        slice_table(skewed, order_by), order_by, total=col("place")
    )
    positions = sorted((row[1] for row in make_skewed_rows()), reverse=True)
    assert collect_sorted_rows(result_df.select("place", "total")) == sorted(
        zip(positions, accumulate(positions))
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_into_small_slices(skewed):
    slice_counts_df = (
        slice_groups(skewed, ["key"], ["place"]).groupBy("key", SLICE_COLUMN).count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 50


def test_groups_are_not_sliced_without_hot_keys(skewed):
    assert not find_hot_keys(skewed, ["key"])
    assert SLICE_COLUMN not in slice_groups(skewed, ["key"], ["place"]).columns


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("k5", 2), ("unused", 3)], "key string, code int"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_all_partitions(spark, skewed):
    lookup_df = create_small_dataframe(spark, [("hot", 1)], "key string, code int")
    partition_sizes = Counter(
        collect_sorted_rows(
            salted_join(skewed, lookup_df, ["key"]).select(spark_partition_id())
        )
    )
    assert len(partition_sizes) == 3


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_int_and_bigint_join_keys(spark):
    left_df = spark.range(100).withColumn("key", lit(7).cast("bigint"))
    assert (
        salted_join(
            left_df, create_small_dataframe(spark, [(7,)], "key int"), ["key"]
        ).count()
        == 100
    )


def test_broadcast_check_accounts_for_string_size(spark):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert fits_broadcast(
            create_small_dataframe(spark, [("x",), (None,)], "text string")
        )
        assert not fits_broadcast(
            create_small_dataframe(spark, [("x" * 1000,)], "text string")
        )


def make_test_graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(13)
    return {
        "chain": [(node, node + 1) for node in range(-100, 200)],
        "star around its largest node": [(2**63 - 1, node) for node in range(300)],
        "scattered": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] * 2,
        "only loops": [(1, 1)],
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shape", make_test_graphs())
def test_connected_components_match_python_reference(spark, shape):
    edges = make_test_graphs()[shape]
    expected: list[set[int]] = []
    for endpoints in ({a, b} for a, b in edges if a != b):
        merged = endpoints.union(
            *(component for component in expected if component & endpoints)
        )
        expected = [
            component for component in expected if not component & endpoints
        ] + [merged]

    nodes_by_label = defaultdict(list)
    labels_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    for node, label in collect_sorted_rows(labels_df):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == sorted(map(sorted, expected))
