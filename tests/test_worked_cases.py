"""Query tests with hand-computed expected results, mostly covering boundary conditions."""

from datetime import date, datetime, timedelta

import pytest

from beatledger.catalog import get_all_queries
from beatledger.ingest import release
from tests.support import (
    assert_same_rows,
    make_incidents_df,
    collect_sorted_rows,
    write_tables,
)

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the given tables. Incident IDs start at 1."""

    def run_query(name: str, records=(), **tables):
        records_with_ids = [
            {"incident_id": incident_id, **row}
            for incident_id, row in enumerate(records, start=1)
        ]
        data_dir = write_tables(tmp_path, incident_records=records_with_ids, **tables)
        return get_all_queries()[name](spark, data_dir)

    return run_query


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_raw_lines(*rows: tuple) -> list[dict]:
    """Build synthetic export lines from (year, type, location, arrest flag) tuples."""
    lines = (
        f"1,c,1/2/{year},b,ch,{primary_type},d,{location},{arrest}"
        for year, primary_type, location, arrest in rows
    )
    return make_records(
        "line_id line source_file", *((n, line, "f") for n, line in enumerate(lines))
    )


def test_arrest_rates_count_a_line_in_each_report_where_it_has_a_key(query):
    lines = make_raw_lines(
        (2020, "A", "x", "TRUE"), (2020, "a", "", "yes"), (2021, "", "x", "true")
    )
    assert collect_sorted_rows(query("arrest_rates", incident_lines=lines)) == [
        ("location", "x", 2, 2, 1.0),
        ("type", "a", 2, 1, 0.5),
        ("year", "2020", 2, 1, 0.5),
        ("year", "2021", 1, 1, 1.0),
    ]


def test_growth_is_null_when_previous_year_is_missing_or_zero(query):
    year_types = [
        (2020, "a"),
        (2020, "a"),
        (2021, "a"),
        (2021, "b"),
        (2023, "b"),
        (23, "b"),
    ]
    result = query(
        "yearly_type_trend",
        incident_lines=make_raw_lines(*((*pair, "", "") for pair in year_types)),
    )
    assert collect_sorted_rows(result) == [
        ("a", 2020, 2, 1.0, None, None),
        ("a", 2021, 1, 0.5, 2, -0.5),
        ("a", 2023, 0, 0.0, None, None),
        ("b", 2020, 0, 0.0, None, None),
        ("b", 2021, 1, 0.5, 0, None),
        ("b", 2023, 1, 1.0, None, None),
    ]


def test_top_five_shares_are_relative_to_all_locations(query):
    lines = make_raw_lines(*((2020, "t", location, "") for location in "fffedcba"))
    assert collect_sorted_rows(
        query("top_locations_per_type", incident_lines=lines)
    ) == [
        ("t", 1, "f", 3, 0.375),
        *(
            ("t", rank, location, 1, 0.125)
            for rank, location in enumerate("abcd", start=2)
        ),
    ]


def test_lift_compares_observed_count_with_expected_under_independence(query):
    lines = make_raw_lines(
        *((2020, *pair, "") for pair in ["ax", "ax", "ay", "by", ("b", "")])
    )
    assert_same_rows(
        collect_sorted_rows(query("type_location_association", incident_lines=lines)),
        [
            ("a", "x", 2, 1.5, 4 / 3, 1),
            ("a", "y", 1, 1.5, 2 / 3, 0.5),
            ("b", "y", 1, 0.5, 2, 0.5),
        ],
    )


def test_rare_key_merge_is_suggested_only_within_edit_distance_two(query):
    locations = ["street"] * 396 + ["stret", "streets x", "strate", "st"]
    lines = make_raw_lines(
        *((2020, "t", location, "") for location in [*locations, "sreets"])
    )
    assert collect_sorted_rows(query("suggest_key_merges", incident_lines=lines)) == [
        ("sreets", 1, "street", 396, 2),
        ("stret", 1, "street", 396, 1),
    ]


def test_line_accounting_counts_each_line_under_its_first_failed_check(query):
    raw_lines = [
        " ",
        "1,c",
        "ID,c,Date,b,ch,T,d,L,A",
        "1,c,2020,b,ch,t,d,,x",
        "1,c,1/2/,b,ch,a\tb",
    ]
    lines = make_records(
        "line_id line source_file",
        *((n, line, "f") for n, line in enumerate(raw_lines)),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            query("report_line_accounting", incident_lines=lines)
        )
    ] == [
        ("arrest", 5, 1, 2, 0, 0, 0, 2),
        ("location", 5, 1, 2, 0, 0, 1, 1),
        ("type", 5, 1, 1, 0, 0, 1, 2),
        ("year", 5, 1, 1, 1, 1, 1, 0),
    ]


def test_week_starts_on_monday_and_ends_on_sunday(query):
    times = [
        datetime(2024, 3, 4),
        datetime(2024, 3, 3, 23, 59),
        datetime(2024, 3, 10, 23),
    ]
    records = make_records("primary_type occurred_at", *(("t", time) for time in times))
    rows = collect_sorted_rows(query("hour_weekday_profile", records))
    assert len(rows) == 168
    assert (rows[0], rows[-1]) == (("t", 1, 0, 1, 1 / 3), ("t", 7, 23, 2, 2 / 3))


def test_rolling_twelve_months_span_years_and_year_to_date_resets(query):
    months = [(2022, 12), (2022, 12), (2023, 1), (2023, 12), (2024, 1)]
    rows = [(1, "t", datetime(*month, 28)) for month in months]
    result = query(
        "monthly_rolling_counts",
        make_records("district_id primary_type occurred_at", *rows),
    )
    assert [row[3:] for row in collect_sorted_rows(result)[10:]] == [
        (0, None, 1, None),
        (0, 3, 1, None),
        (1, 2, 2, 2),
        (1, 2, 1, 1),
    ]


def test_tied_rates_share_a_rank_and_rate_is_null_without_residents(query):
    districts = make_records(
        "district_id residents", (1, 1000), (2, 2000), (3, 500), (4, 0)
    )
    records = make_records(
        "district_id occurred_at",
        *((district_id, NOON) for district_id in (1, 2, 2, 4, 9)),
    )
    result = query("district_rates", records, districts=districts)
    assert collect_sorted_rows(
        result.select("district_id", "n", "rate", "rate_rank")
    ) == [
        (1, 1, 100.0, 1),
        (2, 2, 100.0, 1),
        (3, 0, 0.0, 3),
        (4, 1, None, None),
    ]


def test_expected_district_arrests_use_citywide_rate_per_type(query):
    rows = [
        (1, "a", True),
        (1, "b", False),
        (2, "a", None),
        (2, "a", True),
        (2, "a", True),
    ]
    columns = "occurred_at district_id primary_type arrest"
    records = make_records(columns, *((NOON, *row) for row in [*rows, (3, "b", False)]))
    assert_same_rows(
        collect_sorted_rows(query("adjusted_district_arrest_rates", records)),
        [(1, 2, 1, 0.75, 4 / 3), (2, 3, 2, 2.25, 8 / 9), (3, 1, 0, 0.0, None)],
    )


def test_block_concentration_breaks_ties_by_name(query):
    records = [{"street_block": block} for block in ("c", " C", "b", "a", " ", None)]
    expected = [("a", 1, 2, 3, 0.75), ("b", 1, 3, 4, 1.0), ("c", 2, 1, 2, 0.5)]
    assert collect_sorted_rows(query("block_concentration", records)) == expected


def test_totals_are_sorted_by_key_in_code_point_order(query):
    lines = [
        "b\t1",
        "é\t2",
        "a b\t3",
        "Z\t4",
        "😀\t5",
        "ﬁ\t6",
        "a\t7",
        "10\t8",
        "9\t9",
        "b\t-1",
    ]
    result = query(
        "sort_by_key", count_lines=make_records("line_id line", *enumerate(lines))
    )
    keys, totals = zip(*result.collect())
    assert keys == ("10", "9", "Z", "a", "a b", "b", "é", "ﬁ", "😀")
    assert totals == (8, 9, 4, 7, 3, 0, 2, 6, 5)


def test_beat_conflict_requires_a_strict_majority_district(query):
    beat_districts = [
        (1, 5),
        (1, 5),
        (1, 6),
        (1, None),
        (2, 7),
        (2, 7),
        (2, 8),
        (2, 9),
        (None, 6),
    ]
    result = query(
        "beat_district_conflicts", make_records("beat_id district_id", *beat_districts)
    )
    assert_same_rows(collect_sorted_rows(result), [(3, 1, 6, 5, 2 / 3)])


def test_distinct_event_is_counted_under_the_keys_of_its_first_record(query):
    records = make_records(
        "case_number primary_type street_block occurred_at",
        ("C1", "theft", "a", None),
        (" c1", "fraud", "b", NOON),
        ("C2", "Fraud", "B ", NOON),
        ("", "fraud", "b", None),
        ("", "theft", "a", None),
    )
    result = query("count_distinct_events", records).filter(
        "report IN ('type', 'year')"
    )
    expected = [
        ("type", "fraud", 3, 1),
        ("type", "theft", 2, 2),
        ("year", "2024", 2, 0),
    ]
    assert collect_sorted_rows(result) == expected


def test_missing_coordinates_are_imputed_from_block_centroid(query):
    locations = [
        ("a", 10, 20),
        (" A", 16, 28),
        ("a", 0, 0),
        ("a", 5, None),
        ("b", 0, 0),
        ("", 0, 0),
    ]
    result = query(
        "locate_by_block", make_records("street_block x_m y_m", *locations, ("", 1, 1))
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(incident_id, "a", 13.0, 24.0, 5.0, 2) for incident_id in (3, 4)],
    )


def test_hit_rates_use_only_previous_year_cells(query):
    # In 2022, cell 11 ranks first and cells 0 to 10 tie, so the top ten exclude cells 9 and 10.
    cells = {2022: [*range(12), 11], 2023: [11, 8, 9, 10, 10, 30, 30, 30], 2025: [11]}
    rows = [
        (datetime(year, 1, 1), 250 * cell + 1, 1)
        for year in cells
        for cell in cells[year]
    ]
    result = query("hotspot_hit_rates", make_records("occurred_at x_m y_m", *rows))
    hits = {10: 2, 50: 5, 250: 5}
    assert collect_sorted_rows(result) == [
        (2023, top_n, 8, hits[top_n], hits[top_n] / 8, 1.0) for top_n in hits
    ]


def test_repeat_window_includes_the_720_hour_boundary(query):
    window = timedelta(hours=720)
    second = timedelta(seconds=1)
    times = [NOON, NOON, NOON + window, NOON + window + second]
    result = query(
        "block_repeats",
        make_records("street_block occurred_at", *(("B", t) for t in times)),
    )
    assert collect_sorted_rows(result) == [
        (1, "b", None, None, 0),
        (2, "b", 1, 0, 0),
        (3, "b", 2, 720 * 3600, 2),
        (4, "b", 3, 1, 1),
    ]


def test_count_exactly_three_stddevs_above_mean_is_not_a_spike(query):
    # Two incidents every other day give a mean of 1 and a standard deviation of 1.
    baseline_days = [*range(0, 28, 2)] * 2
    days = {
        1: baseline_days + [28] * 4,
        2: baseline_days + [28] * 5,
        3: [28] * 2,
        4: [28] * 3,
    }
    rows = [
        (district, NOON + timedelta(day)) for district in days for day in days[district]
    ]
    result = query(
        "daily_district_spikes", make_records("district_id occurred_at", *rows)
    )
    last_day = date(2024, 3, 29)
    assert collect_sorted_rows(result) == [
        (1, last_day, 4, 1.0, 1.0, False),
        (2, last_day, 5, 1.0, 1.0, True),
        (3, last_day, 2, 0.0, 0.0, False),
        (4, last_day, 3, 0.0, 0.0, True),
    ]


def test_rename_chain_into_a_cycle_resolves_to_smallest_name_in_cycle(query):
    renames = make_records(
        "old_name new_name renamed_on",
        *(("a", "y"), ("y", "z"), ("Z ", "x"), ("x", "y"), ("same", "SAME")),
        *(("p", "older"), ("p", "r", date(2020, 1, 1)), ("p", "q", date(2020, 1, 1))),
    )
    types = [("A", True), ("z", None), ("z", True), ("p", False), ("same", False)]
    records = make_records("primary_type arrest", *types)
    result = query("canonical_type_counts", records, type_renames=renames)
    assert collect_sorted_rows(result) == [
        ("q", 1, 0, 1),
        ("same", 1, 0, 1),
        ("x", 3, 2, 2),
    ]


def test_as_of_counts_apply_a_message_from_the_monday_after_it_is_received(query):
    feed = make_records(
        "update_id incident_id change_kind primary_type received_at updated_at",
        (1, 1, "update", "b", datetime(2025, 1, 5, 23, 59, 59), datetime(2025, 1, 3)),
        (2, 2, "delete", None, datetime(2025, 1, 6), datetime(2025, 1, 1)),
        (3, 1, "update", "stale", datetime(2025, 1, 21), datetime(2025, 1, 2)),
    )
    records = make_records(
        "primary_type arrest", ("a", True), ("a", True), (None, False)
    )
    assert collect_sorted_rows(
        query("type_counts_as_of", records, incident_updates=feed)
    ) == [
        (date(2025, 1, 6), "NONE", 1, 0),
        (date(2025, 1, 6), "a", 1, 1),
        (date(2025, 1, 6), "b", 1, 0),
        *(
            (date(2025, 1, day), name, 1, 0)
            for day in (13, 27)
            for name in ("NONE", "b")
        ),
    ]


def test_change_feed_audit_reports_each_finding_type(query):
    cases = [
        (1, "update", 2, "a", "no_change", None),
        (1, "update", 1, "b", "stale", 0),
        (1, "insert", 2, "a", "repeated_insert", 0),
        (1, "Delete", 3, "A", "ok", 2),
        (1, "delete", 4, "A", "ok", 3),
        (1, "update", 5, "a", "after_delete", 4),
        (2, "delete", 1, None, "unknown_incident", None),
        (3, "insert", 1, None, "ok", None),
    ]
    feed = make_records(
        "update_id incident_id change_kind updated_at primary_type received_at",
        *(
            (n, *row[:2], NOON + timedelta(row[2]), row[3], NOON)
            for n, row in enumerate(cases)
        ),
    )
    result = query(
        "audit_change_feed", [{"primary_type": "a"}], incident_updates=[*feed, feed[0]]
    )
    expected = [
        (n, row[0], 1 + (n == 0), row[5], row[4]) for n, row in enumerate(cases)
    ]
    assert collect_sorted_rows(result) == expected


def test_nowcast_scales_recent_days_by_historical_reporting_lag(query):
    # Friday's filings arrive 2, 1 and 1 on consecutive days; Saturday's 2 and 1 before the cutoff.
    day_pairs = [
        (3, 3),
        (3, 3),
        (3, 4),
        (3, 5),
        (4, 4),
        (4, 4),
        (4, 5),
        (5, 5),
        (5, 6),
        (2, 3),
        (9, 8),
    ]
    feed = make_records(
        "update_id change_kind occurred_at received_at",
        *(
            (n, "insert", *(datetime(2025, 1, day) for day in pair))
            for n, pair in enumerate(day_pairs)
        ),
    )
    result = query("nowcast_daily_counts", incident_updates=feed * 2).filter(
        "as_of = '2025-01-06'"
    )
    expected = [(3, 4, 4.0, 4), (4, 3, 3 * 4 / 3, 3), (5, 1, 6 / 4 * 4 / 3, 2)]
    assert_same_rows([(row.day.day, *row[3:]) for row in result.collect()], expected)


def test_arrest_curve_censors_deleted_and_recent_incidents(query):
    messages = [
        *((incident_id, "insert", 0, incident_id == 1) for incident_id in range(1, 6)),
        *((2, "delete", 47, True), (2, "update", 48, True), (3, "update", 48, True)),
        *((4, "update", -1, True), (6, "update", 100, True)),
    ]
    feed = make_records(
        "update_id incident_id change_kind updated_at arrest",
        *(
            (n, *row[:2], NOON + timedelta(hours=row[2]), row[3])
            for n, row in enumerate(messages)
        ),
    )
    result = query("time_to_arrest_curves", incident_updates=feed).drop("type_key")
    final_rate = 1 - 4 / 5 * 2 / 3
    expected = [
        (0, 5, 1, 0, 0.2),
        (1, 4, 0, 1, 0.2),
        (2, 3, 1, 0, final_rate),
        (4, 2, 0, 2, final_rate),
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_incidents_are_released_at_the_first_k_anonymous_level(spark, tmp_path, caplog):
    locations = [*[("a", 1, 1)] * 5, *[("b", 1, 1)] * 4, (None, 2, 1), ("c", 3, 2)]
    columns = "primary_type occurred_at street_block beat_id district_id"
    incidents = make_incidents_df(
        spark,
        make_records(columns, *(("T", NOON, *location) for location in locations)),
    )
    with caplog.at_level("INFO", "beatledger"):
        generalized = release.release_incidents(incidents, str(tmp_path / "public"))
    assert "1 incidents were withheld" in caplog.text
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "public"))) == [
        *[(1, "t", False, "a", date(2024, 3, 1))] * 5,
        *[(3, "t", False, "1", date(2024, 1, 1))] * 5,
    ]
    with pytest.raises(ValueError, match="nothing was published"):
        release.publish(generalized.filter("incident_id > 1"), str(tmp_path / "unsafe"))
    assert not (tmp_path / "unsafe").exists()
