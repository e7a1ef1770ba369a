"""CLI tests for the file-based jobs: output, validation, overwrite and resume behaviour."""

import gzip
import os
from pathlib import Path

import pytest

from beatledger import catalog
from beatledger.cli import COMMANDS, main
from beatledger.reports import incremental, jobs
from beatledger.schemas import STANDARD_HEADER
from tests.support import (
    failing_commit,
    snapshot_folder,
    read_part_files,
    collect_sorted_rows,
    write_text,
)

pytestmark = pytest.mark.usefixtures("spark")

EXPORT_LINES = [
    STANDARD_HEADER,
    "1,c,01/02/2015 10:00:00 PM,1 ASH RD,u,THEFT,d,STREET,true,false,1,007",
    "2,c,01/02/2016 10:00:00 PM,2 ELM RD,u,Theft,d,ALLEY,false,false,1,007",
    "3,c,01/02/2016 10:00:00 PM,1 ASH RD,u,ARSON,d,STREET,true,false,1,7",
]
EXPECTED_OUTPUTS = {
    "type": "arson\t1\nprimary type\t1\ntheft\t2\n",
    "location": "alley\t1\nlocation\t1\nstreet\t2\n",
    "year": "2015\t1\n2016\t2\n",
    "arrest": "Arrested\t2\nNot Arrested\t2\n",
}


@pytest.fixture
def export(tmp_path) -> str:
    return write_text(tmp_path / "in" / "export.csv", EXPORT_LINES)


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.mark.parametrize("report", EXPECTED_OUTPUTS)
def test_report_writes_single_sorted_file(export, tmp_path, report):
    output = tmp_path / "new" / "parents" / "out"
    assert run(f"count-by-{report}", export, output) == 0
    assert read_part_files(output) == [EXPECTED_OUTPUTS[report]]
    assert (output / "_SUCCESS").exists()


def test_district_keys_preserve_leading_zeros(export, tmp_path):
    assert run("arrests-by-district", export, tmp_path / "out") == 0
    assert read_part_files(tmp_path / "out") == ["007\t1\n7\t1\n"]


def test_reads_gzip_input_with_crlf_line_endings(tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress("\r\n".join(EXPORT_LINES).encode())
    )
    assert run("count-by-type", tmp_path / "export.csv.gz", tmp_path / "out") == 0
    assert read_part_files(tmp_path / "out") == [EXPECTED_OUTPUTS["type"]]


@pytest.mark.parametrize("report", ["type", "location", "year"])
def test_existing_output_dir_is_rejected_and_unchanged(export, tmp_path, report):
    write_text(tmp_path / "out" / "notes.txt", ["keep me"])
    before = snapshot_folder(tmp_path / "out")
    assert run(f"count-by-{report}", export, tmp_path / "out") == 1
    assert snapshot_folder(tmp_path / "out") == before


def test_arrest_report_overwrites_previous_output(export, tmp_path):
    write_text(tmp_path / "out" / "part-99999", ["stale\t9"])
    for _ in range(2):
        assert run("count-by-arrest", export, tmp_path / "out") == 0
        assert read_part_files(tmp_path / "out") == [EXPECTED_OUTPUTS["arrest"]]


def test_does_not_overwrite_dir_containing_input(tmp_path):
    source = write_text(tmp_path / "part-00000", EXPORT_LINES)
    assert run("count-by-arrest", source, tmp_path) == 1
    assert Path(source).exists()


def test_does_not_overwrite_dir_containing_unrelated_files(export, tmp_path):
    notes_path = write_text(tmp_path / "home" / "notes.txt", ["keep me"])
    assert run("count-by-arrest", export, tmp_path / "home") == 1
    assert Path(notes_path).exists()


def test_strict_year_job_fails_without_partial_output(tmp_path):
    source = write_text(tmp_path / "export.csv", [*EXPORT_LINES, "4,c,2016-01-02"])
    assert run("count-by-year", source, tmp_path / "strict") == 1
    assert not (tmp_path / "strict" / "_SUCCESS").exists()
    assert read_part_files(tmp_path / "strict") == []
    assert run("count-by-year", source, tmp_path / "lenient", "--lenient") == 0
    assert read_part_files(tmp_path / "lenient") == [EXPECTED_OUTPUTS["year"]]


def test_field_job_accepts_separator_and_overwrites_only_with_replace_flag(tmp_path):
    source = write_text(
        tmp_path / "export.txt", [line.replace(",", "|") for line in EXPORT_LINES]
    )
    command = [
        "count-by-field",
        source,
        tmp_path / "out",
        3,
        "--sep",
        "|",
        "--files",
        2,
    ]
    assert run(*command) == 0
    assert run(*command, "--skip-header") == 1
    assert run(*command, "--skip-header", "--replace") == 0
    assert read_part_files(tmp_path / "out") == ["1 ash rd\t2\n", "2 elm rd\t1\n"]


def test_full_run_is_skipped_when_sample_fails(export, tmp_path):
    assert (
        run("sample-then-full", tmp_path / "missing.csv", export, tmp_path / "out") == 1
    )
    assert not (tmp_path / "out" / "full").exists()


def test_sample_run_is_skipped_when_full_output_exists(export, tmp_path):
    (tmp_path / "out" / "full").mkdir(parents=True)
    assert run("sample-then-full", export, export, tmp_path / "out") == 1
    assert not (tmp_path / "out" / "sample").exists()


def test_run_all_reports_resumes_after_partial_failure(export, tmp_path, monkeypatch):
    root = tmp_path / "reports"
    write_counts = jobs.write_counts

    def fail_on_year(counts, path, mode, **options):
        if path.endswith("year"):
            write_text(Path(path) / "part-00007", ["half\t1"])
            raise OSError("disk full")
        write_counts(counts, path, mode, **options)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_counts", fail_on_year)
        assert run("run-all-reports", export, root) == 1
    before_resume = snapshot_folder(root / "report=type")
    assert run("run-all-reports", export, root) == 0
    assert snapshot_folder(root / "report=type") == before_resume
    for report, expected in EXPECTED_OUTPUTS.items():
        assert read_part_files(root / f"report={report}") == [expected]


def test_runs_only_selected_reports(export, tmp_path):
    assert (
        run("run-all-reports", export, tmp_path / "out", "--reports", "year", "type")
        == 0
    )
    assert sorted(os.listdir(tmp_path / "out")) == ["report=type", "report=year"]
    assert run("run-all-reports", export, tmp_path / "out", "--reports", "weather") == 1


def test_merge_counts_skips_malformed_lines_and_is_idempotent(tmp_path):
    first_path = write_text(tmp_path / "a.tsv", ["b\t2", "a\t1", "broken", "b\t-2"])
    second_path = write_text(tmp_path / "b.tsv", ["a\t4", "c\t1.5"])
    assert run("merge-counts", first_path, second_path, tmp_path / "merged") == 0
    assert run("merge-counts", tmp_path / "merged", tmp_path / "again") == 0
    assert (
        read_part_files(tmp_path / "merged")
        == read_part_files(tmp_path / "again")
        == ["a\t5\nb\t0\n"]
    )


def test_merge_reports_sums_counts_across_roots(export, tmp_path):
    for name in ("one", "two"):
        assert run("run-all-reports", export, tmp_path / name) == 0
    assert (
        run("merge-reports", tmp_path / "one", tmp_path / "two", tmp_path / "both") == 0
    )
    assert read_part_files(tmp_path / "both" / "report=year") == ["2015\t2\n2016\t4\n"]


def test_merge_reports_rejects_incomplete_root(tmp_path):
    write_text(tmp_path / "root" / "report=type" / "by_hand.tsv", ["a\t1"])
    assert run("merge-reports", tmp_path / "root", tmp_path / "first") == 0
    (tmp_path / "root" / "report=year").mkdir()
    assert run("merge-reports", tmp_path / "root", tmp_path / "second") == 1


def test_stream_processes_available_files_and_output_is_readable(
    export, tmp_path, capsys
):
    assert (
        run(
            "stream-reports", tmp_path / "in", tmp_path / "live", "--files-per-batch", 1
        )
        == 0
    )
    assert run("read", "stream-reports", tmp_path / "live") == 0
    assert "primary type" in capsys.readouterr().out


def test_totals_count_files_exactly_once_across_failures_and_noop_runs(
    spark, export, tmp_path
):
    input_dir = tmp_path / "in"
    root = tmp_path / "totals"
    assert run("update-type-totals", input_dir, root) == 0
    committed_state = snapshot_folder(root / "data"), snapshot_folder(root / "commits")
    assert run("update-type-totals", input_dir, root) == 0
    assert (
        snapshot_folder(root / "data"),
        snapshot_folder(root / "commits"),
    ) == committed_state

    # Truncate the first file to verify it is not reprocessed; backdate the second file's mtime.
    write_text(Path(export), [])
    os.utime(write_text(input_dir / "late.csv", [EXPORT_LINES[1], "short"]), (1e9, 1e9))
    for after_commit in (False, True):
        with failing_commit(version=2, after_commit=after_commit):
            assert run("update-type-totals", input_dir, root) == 1
    assert run("update-type-totals", input_dir, root) == 0

    totals_df = incremental.read_type_totals(spark, str(root))
    assert collect_sorted_rows(totals_df) == [
        ("arson", 1),
        ("primary type", 1),
        ("theft", 3),
    ]
    per_file_counts = collect_sorted_rows(
        incremental.read_counted_files(spark, str(root))
    )
    assert [row[1:] for row in per_file_counts if row[0].endswith("late.csv")] == [
        (None, 1),
        ("theft", 1),
    ]


def test_query_command_shows_or_saves_results(spark, small_dir, tmp_path, capsys):
    assert run("query", "count_by_named_columns", small_dir, "--show", 500) == 0
    assert "Not Arrested" in capsys.readouterr().out
    assert run("query", "count_by", small_dir, "--save", tmp_path / "saved") == 0
    assert spark.read.parquet(str(tmp_path / "saved")).columns == ["key", "n"]
    assert run("query", "no_such_query", small_dir) == 1


def test_list_command_prints_all_queries(capsys):
    assert run("list") == 0
    assert set(catalog.get_all_queries()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
