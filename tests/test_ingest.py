"""Tests for parsing, repairing, loading and exporting incidents."""

import csv
from datetime import datetime

import pytest

from beatledger.ingest import export, loading, parsing, repair
from beatledger.schemas import FIELD_INDEX, INCIDENT_COLUMNS, STANDARD_HEADER
from tests.awkward import DST_GAP_TIME
from tests.support import (
    snapshot_folder,
    make_incidents_df,
    make_raw_lines_df,
    read_part_files,
    collect_sorted_rows,
    write_text,
)

VALID_FIELDS = "1,C-1,03/27/2019 09:05:00 PM,1 ASH RD,PHONE,THEFT,d,ROAD,true,false,01,007,5,6,".split(
    ","
)


def make_csv_line(**values: str) -> str:
    """Build a CSV line from valid defaults, overriding the columns given in `values`."""
    fields = list(VALID_FIELDS)
    for column, text in values.items():
        fields[FIELD_INDEX[column]] = text
    return ",".join(fields)


REJECT_REASON_CASES = [
    (make_csv_line(), None),
    (make_csv_line(incident_id='" 12 "', description='"a, ""b"""'), None),
    (make_csv_line(description='"' + 'x,""' * 50_000 + '"'), None),
    (" \t", "blank"),
    ('id,"open', "bad_quotes"),
    (make_csv_line(description=' "padded"'), "bad_quotes"),
    ('" Id ",short', "header"),
    (make_csv_line() + ",", "wrong_width"),
    (make_csv_line(incident_id="-1", occurred_at=""), "bad_id"),
    (make_csv_line(incident_id="1" * 19), "bad_id"),
    (make_csv_line(incident_id="1\x85"), "bad_id"),
    (make_csv_line(occurred_at="02/29/2019 09:05:00 PM"), "bad_date"),
    (make_csv_line(occurred_at="12/31/1899 09:05:00 PM"), "bad_date"),
    (make_csv_line(occurred_at="03/27/2019 00:05:00 AM"), "bad_date"),
    (make_csv_line(occurred_at="3/27/2019 09:05:00 PM"), "bad_date"),
]

VALUES = [
    ("occurred_at", "01/01/1900 12:00:00 AM", datetime(1900, 1, 1)),
    ("occurred_at", "02/29/2020 12:30:59 PM", datetime(2020, 2, 29, 12, 30, 59)),
    ("updated_at", "2020-02-29", None),
    ("description", '" Said ""no"", left "', 'Said "no", left'),
    ("description", '""', None),
    ("description", "\tkept\t", "\tkept\t"),
    ("arrest", " FALSE ", False),
    ("arrest", "Y", None),
    ("beat_id", "9" * 18, 10**18 - 1),
    ("beat_id", "+1", None),
    ("x_m", "0" * 9, 0),
    ("x_m", "0" * 10, None),
]


def test_validation_assigns_first_matching_reject_reason(spark):
    validated_df = parsing.validate_lines(
        make_raw_lines_df(spark, [text for text, _ in REJECT_REASON_CASES])
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(validated_df.select("line_id", "reason"))
    ]
    assert reasons == [reason for _, reason in REJECT_REASON_CASES]


def test_fields_parse_to_typed_values_or_null(spark):
    lines_df = make_raw_lines_df(
        spark, [make_csv_line(**{column: text}) for column, text, _ in VALUES]
    )
    rows = parsing.get_accepted_lines(lines_df).orderBy("line_id").collect()
    assert [row[column] for row, (column, _, _) in zip(rows, VALUES)] == [
        v for _, _, v in VALUES
    ]


def test_repairs_only_formatting_errors(spark):
    malformed_lines = [
        make_csv_line(incident_id="#1", occurred_at="2019-03-27"),
        make_csv_line(description='12" gap', location_type=' "BOAT, BARGE"'),
        make_csv_line(updated_at="03/28/2019 09:05:00 PM") + ",,",
        make_csv_line(occurred_at="2019-02-30"),
        make_csv_line()[:40],
    ]
    repaired_df = repair.repair_lines(
        parsing.get_rejected_lines(make_raw_lines_df(spark, malformed_lines))
    )
    assert collect_sorted_rows(repaired_df.select("line_id", "repairs", "line")) == [
        (
            1,
            "decorated_id,iso_date,midnight_assumed",
            make_csv_line(occurred_at="03/27/2019 12:00:00 AM"),
        ),
        (
            2,
            "space_before_quote,stray_quote",
            make_csv_line(description='"12"" gap"', location_type='"BOAT, BARGE"'),
        ),
        (3, "trailing_commas", make_csv_line(updated_at="03/28/2019 09:05:00 PM")),
    ]


def test_load_partitions_by_year_and_rerun_overwrites_both_outputs(spark, tmp_path):
    line_2020 = make_csv_line(occurred_at="03/27/2020 09:05:00 PM")
    output = tmp_path / "out"
    first_path = write_text(
        tmp_path / "first.csv", [STANDARD_HEADER, make_csv_line(), line_2020]
    )
    loading.load_incidents(spark, first_path, str(output))
    partitions = sorted(
        path.name for path in (output / "table=incidents").glob("year=*")
    )
    assert partitions == ["year=2019", "year=2020"]

    second_path = write_text(
        tmp_path / "second.csv", [line_2020, line_2020, " too,short "]
    )
    loading.load_incidents(spark, second_path, str(output))
    loaded_df = loading.read_loaded_incidents(spark, str(output))
    assert collect_sorted_rows(loaded_df.select("year")) == [(2020,), (2020,)]
    (rejected,) = loading.read_loaded_quarantine(spark, str(output)).collect()
    assert (rejected.line, rejected.reason) == (" too,short ", "wrong_width")
    assert rejected.source_file.endswith("second.csv")


def test_load_scans_once_and_readers_require_success_marker(spark, tmp_path):
    source = write_text(tmp_path / "in.csv", [make_csv_line(), "bad"])
    output = tmp_path / "out"
    sc = spark.sparkContext
    sc.setJobGroup("load", "one load")
    loading.load_incidents(spark, source, str(output))
    sc.setJobGroup("other", "everything else")
    (job_id,) = sc.statusTracker().getJobIdsForGroup("load")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1

    (output / "_SUCCESS").unlink()
    readers = (loading.read_loaded_incidents, loading.read_loaded_quarantine)
    for read in (*readers, export.read_exported_lines):
        with pytest.raises(FileNotFoundError):
            read(spark, str(output))


@pytest.mark.usefixtures("unusual_session")
def test_export_and_load_round_trip(spark, tmp_path):
    texts = [
        "plain",
        'said "no", left',
        '"',
        ",",
        "back\\slash",
        "夜市 \U0001f600",
        "#1",
        None,
    ]
    incidents_df = make_incidents_df(
        spark,
        [
            {
                "occurred_at": DST_GAP_TIME,
                "description": text,
                "arrest": False,
                "x_m": index,
            }
            for index, text in enumerate(texts)
        ],
    )
    export.export_incidents(incidents_df.repartition(3), str(tmp_path / "export"))
    files = [
        list(csv.reader(text.splitlines()))
        for text in read_part_files(tmp_path / "export")
    ]
    assert [",".join(rows[0]) for rows in files] == [STANDARD_HEADER] * 3
    assert sorted(row[6] for rows in files for row in rows[1:]) == sorted(
        t or "" for t in texts
    )

    loading.load_incidents(spark, str(tmp_path / "export"), str(tmp_path / "loaded"))
    loaded_df = loading.read_loaded_incidents(spark, str(tmp_path / "loaded"))
    assert collect_sorted_rows(
        loaded_df.select(*INCIDENT_COLUMNS)
    ) == collect_sorted_rows(incidents_df)


def test_export_fails_if_output_dir_exists(spark, tmp_path):
    write_text(tmp_path / "notes.txt", ["keep me"])
    before = snapshot_folder(tmp_path)
    with pytest.raises(FileExistsError):
        export.export_incidents(make_incidents_df(spark, [{}]), str(tmp_path))
    assert snapshot_folder(tmp_path) == before
