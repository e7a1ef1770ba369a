"""Test reading, summing and writing `key<TAB>n` lines."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from beatledger.operators.aggregates import sum_by_key
from beatledger.reports.comparison import compare_latest_runs
from beatledger.session import session_settings
from beatledger.sources import count_files
from beatledger.sources.tables import create_small_dataframe
from tests.support import make_raw_lines_df, read_part_files, collect_sorted_rows, table

MAX_BIGINT = 2**63 - 1

CASES = [
    ("0\t5", "ok", "0", 5),
    (" a\t2 ", "ok", "a", 2),
    ("b\t-3", "ok", "b", -3),
    ("b\t+3", "ok", "b", 3),
    ("c\t 007", "ok", "c", 7),
    ("C \t\t1", "ok", "C ", 1),
    (f"big\t{MAX_BIGINT}", "ok", "big", MAX_BIGINT),
    (f"big\t{-MAX_BIGINT - 1}", "ok", "big", -MAX_BIGINT - 1),
    (f"big\t{MAX_BIGINT + 1}", "bad_count", None, None),
    ("d\t1.5", "bad_count", None, None),
    ("d\t1e3", "bad_count", None, None),
    ("d\t1_000", "bad_count", None, None),
    ("e\t1\t2", "bad_count", None, None),
    ("f\t", "no_tab", None, None),
    ("\t1", "no_tab", None, None),
    (" \t ", "blank", None, None),
]

# Sorted by code point, which differs from UTF-16 order for the last two keys.
EDGE_CASE_COUNTS = [
    ('"school', 2),
    ("a", 0),
    ("a ", -4),
    ("a\\b", 1),
    ("ｚ", 7),
    ("\U0001f600", 2**40),
]


def make_counts_df(spark, rows):
    return create_small_dataframe(spark, rows, "key string, n bigint")


def test_validation_returns_status_key_and_count_per_line(spark):
    lines_df = make_raw_lines_df(spark, [case[0] for case in CASES]).drop("source_file")
    assert collect_sorted_rows(count_files.validate_count_lines(lines_df)) == [
        (line_id, *case[1:]) for line_id, case in enumerate(CASES, start=1)
    ]


def test_partial_sum_may_exceed_bigint_range(spark):
    counts_df = make_counts_df(
        spark, [("k", MAX_BIGINT), ("k", MAX_BIGINT), ("k", -MAX_BIGINT)]
    ).coalesce(1)
    assert collect_sorted_rows(sum_by_key(counts_df)) == [("k", MAX_BIGINT)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_overflowing_bigint_raises(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="beyond 64 bits"):
            sum_by_key(make_counts_df(spark, [("k", MAX_BIGINT), ("k", 1)])).collect()


def test_single_file_output_is_sorted_unescaped_and_round_trips(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    count_files.write_counts(
        make_counts_df(spark, reversed(EDGE_CASE_COUNTS)), output_dir
    )
    assert read_part_files(output_dir) == [
        "".join(f"{key}\t{n}\n" for key, n in EDGE_CASE_COUNTS)
    ]
    assert (
        collect_sorted_rows(count_files.read_counts(spark, output_dir))
        == EDGE_CASE_COUNTS
    )


def test_multi_file_output_is_globally_sorted_and_numbered_across_splits(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    rows = sorted([*EDGE_CASE_COUNTS, *((f"k{i}", i) for i in range(300))])
    count_files.write_counts(
        make_counts_df(spark, reversed(rows)), output_dir, single_file=False, files=4
    )
    assert len(read_part_files(output_dir)) == 4
    assert "".join(read_part_files(output_dir)) == "".join(
        f"{key}\t{n}\n" for key, n in rows
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        numbered_rows = collect_sorted_rows(
            count_files.read_numbered_counts(spark, output_dir)
        )
    assert numbered_rows == [
        (*row, position) for position, row in enumerate(rows, start=1)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_write_reports_sorts_each_report_by_key(spark, tmp_path):
    keys = [f"k{i}" for i in range(200)]
    rows = [(report, key, 1) for key in keys for report in ("type", "block")]
    root = str(tmp_path / "root")
    count_files.write_reports(
        create_small_dataframe(spark, rows, "report string, key string, n bigint"), root
    )
    for report in ("type", "block"):
        contents = "".join(read_part_files(count_files.report_folder(root, report)))
        assert contents == "".join(f"{key}\t1\n" for key in sorted(keys))


def test_read_counts_rejects_incomplete_directory(spark, tmp_path):
    (tmp_path / "part-00000").write_text("a\t1\n")
    with pytest.raises(FileNotFoundError):
        count_files.read_counts(spark, str(tmp_path))


def test_run_without_valid_lines_still_counts_as_latest(spark):
    monthly_lines = [(1, "old\t1"), (2, "a\t0"), (3, "not a count")]
    rows = [
        {
            "line_id": month,
            "report": "type",
            "run_date": date(2024, month, 1),
            "line": line,
        }
        for month, line in monthly_lines
    ]
    result_df = compare_latest_runs(table(spark, "count_lines", rows))
    assert collect_sorted_rows(result_df) == [("type", "a", 0, None, 0, "removed")]
