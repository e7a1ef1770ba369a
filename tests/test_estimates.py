"""Test sampling and sketch error bounds, and raking against a reference implementation."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from beatledger.catalog import load_equivalent_sql
from beatledger.estimates import queries, raking, sampling, sketches
from beatledger.schemas import STANDARD_HEADER
from beatledger.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_raw_lines_df,
    read_part_files,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sample_is_representative_and_has_distinct_unmodified_data_lines(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    data_lines_sql = f"({load_equivalent_sql('keyed_lines')}) WHERE is_data"
    rows = fetch_sql_rows(
        f"SELECT line_id, source_file, line, type_key FROM {data_lines_sql}", data_dir
    )
    population = {row[:3]: row for row in rows}
    sample = {
        population[row]
        for row in collect_sorted_rows(queries.draw_sample_file(spark, data_dir))
    }
    assert len(sample) == 10_000
    for column_idx in (1, 3):
        sample_counts = Counter(row[column_idx] for row in sample)
        for value, n in Counter(row[column_idx] for row in rows).items():
            assert abs(sample_counts[value] / len(sample) - n / len(rows)) <= 0.025


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    lines_df = read_table(spark, small_dir, "incident_lines")
    sample = collect_sorted_rows(sampling.sample_data_lines(lines_df, 50, seed=1))
    assert (
        collect_sorted_rows(
            sampling.sample_data_lines(lines_df.repartition(7), 50, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(sampling.sample_data_lines(lines_df, 50, seed=2)) != sample
    )


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (3, 3), (9, 4)])
def test_sample_file_has_expected_size_when_data_lines_are_sparse(
    spark, tmp_path, size, expected
):
    lines_df = make_raw_lines_df(
        spark, [" a ", "id,b", *[" ", " ID,x", "ID"] * 700, "IDs,c", "a"]
    )
    sample = collect_sorted_rows(
        sampling.write_sample_file(lines_df, str(tmp_path / "out"), size)
    )
    assert len(sample) == expected
    expected_text = "".join(
        f"{line}\n" for line in [STANDARD_HEADER, *(row[2] for row in sample)]
    )
    assert read_part_files(tmp_path / "out") == [expected_text]


def test_approx_distinct_cases_are_within_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(
        f"""
        SELECT
            coalesce(type_key, 'ALL'), coalesce(year_key, 'ALL'), count(*), count(DISTINCT number)
        FROM (SELECT *, lower(trim(fields[2], ws)) AS number FROM ({load_equivalent_sql("keyed_lines")}))
        WHERE type_key IS NOT NULL AND year_key IS NOT NULL AND number <> ''
        GROUP BY CUBE (type_key, year_key)
        """,
        data_dir,
    )
    estimates = collect_sorted_rows(queries.approx_distinct_cases(spark, data_dir))
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_merged_sketches_deduplicate_cases_across_overlapping_exports(spark):
    def build_sketches(*cases: str):
        texts = [f"1,{case},1/2/2020,b,u,T" for case in cases]
        return sketches.summarise_cases(make_raw_lines_df(spark, texts))

    merged_df = sketches.estimate_cases(
        build_sketches("a", "b").union(build_sketches(" B", "c", ""))
    )
    assert ("ALL", "ALL", 4, 3) in collect_sorted_rows(merged_df)


def test_frequent_pair_at_exact_threshold_is_found_in_long_tail(spark):
    texts = [f"1,c,d,block {i},u,T" for i in range(4981)]
    lines_df = make_raw_lines_df(
        spark, ["1,c,d,on,u,T"] * 10 + texts + ["1,c,d,under,u,T"] * 9
    )
    assert collect_sorted_rows(
        sketches.find_frequent_block_types(lines_df.repartition(3))
    ) == [("on", "t", 10)]


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays = fetch_sql_rows(
        """
        SELECT
            district_id,
            list_sort(list((epoch_us(updated_at) - epoch_us(occurred_at)) // 1000000))
        FROM incident_records
        WHERE district_id IS NOT NULL AND updated_at >= occurred_at
        GROUP BY district_id
        """,
        data_dir,
    )
    result = collect_sorted_rows(queries.approx_update_delay_quantiles(spark, data_dir))
    for row, (district, seconds) in zip(result, sorted(delays), strict=True):
        n = len(seconds)
        assert row[:3] == (district, n, seconds[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(seconds, value) + 1, bisect_right(seconds, value) + 1
            )
            assert any(abs(rank - quantile * n) <= 1 + 0.005 * n for rank in ranks)


def expected_raked_weights(data_dir: str, passes: int) -> list[tuple]:
    def count_cells(table: str) -> Counter:
        keyed_sql = load_equivalent_sql("keyed_lines").replace("incident_lines", table)
        rows = fetch_sql_rows(
            f"SELECT type_key, year_key, arrest_key FROM ({keyed_sql})", data_dir
        )
        return Counter(row for row in rows if all(row))

    sample_counts = count_cells("(SELECT *, '' AS source_file FROM sample_lines)")
    sample_keys_by_axis = [set(keys) for keys in zip(*sample_counts)]
    population = [
        cell
        for cell in count_cells("incident_lines").elements()
        if all(key in keys for key, keys in zip(cell, sample_keys_by_axis))
    ]
    weights = dict.fromkeys(sample_counts, 1.0)
    for axis in [0, 1, 2] * passes:
        targets = Counter(cell[axis] for cell in population)
        marginals = defaultdict(float)
        for cell, weight in weights.items():
            marginals[cell[axis]] += weight * sample_counts[cell]
        for cell in weights:
            weights[cell] *= targets[cell[axis]] / (marginals[cell[axis]] or 1)
    return [(*cell, sample_counts[cell], weight) for cell, weight in weights.items()]


def test_raking_matches_reference_implementation(spark, data_dir):
    result_df = queries.rake_sample_weights(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(result_df), expected_raked_weights(data_dir, passes=20)
    )


@pytest.mark.usefixtures("as_if_large")
def test_raking_matches_reference_without_broadcasts(spark, awkward_dir):
    sample_df = read_table(spark, awkward_dir, "sample_lines")
    population_df = read_table(spark, awkward_dir, "incident_lines")
    result_df = raking.rake_weights(sample_df, population_df, passes=20)
    assert_same_rows(
        collect_sorted_rows(result_df), expected_raked_weights(awkward_dir, passes=20)
    )
