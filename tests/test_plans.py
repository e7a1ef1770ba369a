"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from beatledger.catalog import get_all_queries
from beatledger.reports import counts
from beatledger.reports.keys import count_reports
from beatledger.sources.tables import read_table
from tests.support import get_physical_plan

QUERIES = get_all_queries()


@pytest.mark.parametrize(
    "report",
    [
        counts.count_by_type,
        counts.count_by_location,
        counts.count_by_year,
        counts.count_by_arrest,
        counts.arrests_by_district,
        count_reports,
    ],
)
def test_report_scans_and_parses_once_and_aggregates_before_shuffle(
    spark, small_dir, report
):
    plan = get_physical_plan(report(read_table(spark, small_dir, "incident_lines")))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<line:string>"]
    assert plan.count("trim(line") == plan.count("split(line") == 1
    assert "partial_count" in plan.split("Exchange")[-1]


def test_typed_analyses_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(QUERIES["hour_weekday_profile"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(primary_type), IsNotNull(occurred_at)]" in plan
    assert "ReadSchema: struct<occurred_at:timestamp_ntz,primary_type:string>" in plan


def test_top_locations_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["top_locations_per_type"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.usefixtures("as_if_large")
def test_two_window_scans_over_hot_key_share_one_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["block_repeats"](spark, small_dir))
    assert "_slice" in plan and plan.count("Exchange hashpartitioning") == 1
