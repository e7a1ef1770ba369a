"""Tests for the count reports, using raw lines with hand-computed expected keys."""

import random
import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from beatledger.functions.text import WHITE_SPACE
from beatledger.operators import records
from beatledger.operators.aggregates import sum_by_key
from beatledger.reports import counts
from beatledger.reports.headers import count_by_header_name
from beatledger.reports.keys import count_reports, trace_keys
from beatledger.schemas import STANDARD_HEADER
from tests import awkward
from tests.support import make_raw_lines_df, collect_sorted_rows

YES = "Arrested"
NO = "Not Arrested"
BAD = "bad date"

# Synthetic lines, many deliberately malformed, with expected type, location, year and arrest keys.
CASES = [
    (STANDARD_HEADER, "primary type", "location", None, NO),
    (
        "1,A1,01/02/2015 10:00:00 PM,b,u,THEFT,d,STREET,true",
        "theft",
        "street",
        "2015",
        YES,
    ),
    (
        "2,A2,03/04/2016 01:00:00 AM,b,u,Theft,d,street,FALSE",
        "theft",
        "street",
        "2016",
        NO,
    ),
    ("", None, None, None, None),
    (" \t ", None, None, None, None),
    ("3,A3", None, None, None, None),
    ("4,A4,05/06/2015", None, None, "2015", None),
    ("5,A5,05/06/2015,b,u,ARSON\xa0", "arson", None, "2015", None),
    ("6,A6,05/06/2016,b,u,ARSON,d,ALLEY", "arson", "alley", "2016", None),
    ("7,A7,05/06/2016,b,u,,d,,", None, None, "2016", NO),
    (
        '8,A8,07/08/2017,b,u,BATTERY,d,"SCHOOL, PUBLIC",true',
        "battery",
        '"school',
        "2017",
        NO,
    ),
    ('9,A9,07/08/2017,b,u,BATTERY,"X, Y",STREET,true', "battery", 'y"', "2017", NO),
    ("10,A10,1/2/15,b,u,THEFT ,d,STREET, true", "theft ", "street", "15", NO),
    ("\t11,A11,13/45/2020,b,u,THEFT,d,STREET,TRUE \t", "theft", "street", "2020", YES),
    ("12,A12,01/02/ 10:00,b,u,THEFT,d,STREET,1", "theft", "street", None, NO),
    ("13,A13,01/02/2015,b,u,A\tB,d,STREET\t,true", None, None, "2015", YES),
    (
        "14,A14,01/02/2015,b,u, ΟΔΟΣ,d,İ,yes",
        "οδος",
        "i\N{COMBINING DOT ABOVE}",
        "2015",
        NO,
    ),
    ("15,A15,2015-01-02,b,u,THEFT,d,STREET,true", "theft", "street", BAD, YES),
    ("16,A16,,b,u,THEFT,d,STREET,t", "theft", "street", BAD, NO),
    ("id,Case Number,Date", None, None, BAD, None),
]
TEXTS = [case[0] for case in CASES]


def expected_counts(position: int, cases=CASES) -> list[tuple]:
    keys = (case[position] for case in cases)
    return sorted(Counter(key for key in keys if key not in (None, BAD)).items())


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@pytest.mark.parametrize(
    ("report", "position"),
    [
        (counts.count_by_type, 1),
        (counts.count_by_location, 2),
        (counts.count_by_arrest, 4),
    ],
)
def test_report_returns_sorted_counts_with_and_without_headers(spark, report, position):
    lines_df = make_raw_lines_df(spark, TEXTS)
    assert collect_rows(report(lines_df)) == expected_counts(position)
    assert collect_rows(report(lines_df, skip_header=True)) == expected_counts(
        position, CASES[1:]
    )


def test_lenient_year_report_drops_bad_dates(spark):
    result_df = counts.count_by_year(make_raw_lines_df(spark, TEXTS), on_error="drop")
    assert collect_rows(result_df) == expected_counts(3)


def test_strict_year_report_accepts_headers_and_short_lines(spark):
    accepted_lines = [text for text, _, _, year, _ in CASES if year != BAD]
    assert collect_rows(
        counts.count_by_year(make_raw_lines_df(spark, accepted_lines))
    ) == expected_counts(3)


@pytest.mark.parametrize("text", [text for text, _, _, year, _ in CASES if year == BAD])
def test_strict_year_report_fails_on_bad_date(spark, text):
    with pytest.raises(PySparkException, match="date without a year"):
        counts.count_by_year(make_raw_lines_df(spark, [TEXTS[1], text])).collect()


def test_trace_keys_returns_report_keys_per_line(spark):
    assert collect_sorted_rows(trace_keys(make_raw_lines_df(spark, TEXTS))) == [
        (
            line_id,
            crime_type,
            location,
            None if year == BAD else year,
            arrest,
            year == BAD,
        )
        for line_id, (_, crime_type, location, year, arrest) in enumerate(
            CASES, start=1
        )
    ]


def test_whitespace_constant_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text('aB İΣß,,,|.\\"\t\x1c\xa0\x00夜\U0001f600', max_size=12), min_size=30
    ),
    index=st.integers(0, 2),
    sep=st.sampled_from([",", "|", ".", "\\", "\t", " ", ",,", "夜"]),
)
def test_count_by_field_matches_python_string_methods(spark, texts, index, sep):
    split_lines = (text.strip().split(sep) for text in texts)
    keys = (
        fields[index].lower().lstrip() for fields in split_lines if len(fields) > index
    )
    expected = Counter(key for key in keys if key and "\t" not in key)
    result_df = counts.count_by_field(make_raw_lines_df(spark, texts), index, sep)
    assert collect_rows(result_df) == sorted(expected.items())


def test_report_counts_are_additive_across_input_splits(spark):
    texts = awkward.generate_raw_lines(random.Random(5), 300)
    partial_dfs = [
        count_reports(make_raw_lines_df(spark, subset))
        for subset in (texts[::2], texts[1::2])
    ]
    full_df = count_reports(make_raw_lines_df(spark, reversed(texts)).repartition(5))
    assert collect_sorted_rows(
        sum_by_key(partial_dfs[0].union(partial_dfs[1]), ["report", "key"])
    ) == collect_sorted_rows(full_df)


def test_record_operators_accept_named_columns(spark):
    df = spark.sql("VALUES ('1/2/2019 x', true), (NULL, NULL) AS t(day, flag)")
    assert collect_sorted_rows(records.extract_year(df, "day").select("key")) == [
        ("2019",)
    ]
    labelled_df = records.label_flag(df, col("flag"), yes="y", no="n")
    assert collect_sorted_rows(labelled_df.select("key")) == [("n",), ("y",)]


@pytest.mark.parametrize(
    "misuse",
    [
        lambda lines_df: counts.count_by_field(lines_df, -1),
        lambda lines_df: counts.count_by_field(lines_df, 1, sep=""),
        lambda lines_df: counts.count_by_year(lines_df, on_error="ignore"),
    ],
)
def test_invalid_arguments_raise_value_error(spark, misuse):
    with pytest.raises(ValueError):
        misuse(make_raw_lines_df(spark))


def test_count_by_header_name_resolves_column_per_file_and_lists_skipped_files(
    spark, tmp_path, caplog
):
    lines_df = make_raw_lines_df(
        spark,
        swapped=["1,PARK,x", "id, LOCATION ,Other", "2,Park,x", "ID,Other,Location"],
        headless=["1,c,d,b,u,t,d,ALLEY"],
        lacking=["ID,Date", "1,c,d,b,u,t,d,LOST"],
    )
    result_df = count_by_header_name(lines_df, "Location", str(tmp_path / "skipped"))
    assert collect_sorted_rows(result_df) == [("alley", 1), ("park", 2)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "skipped"))) == [
        ("lacking", "ID,Date")
    ]
    assert "were skipped" in caplog.text
