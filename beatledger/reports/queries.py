"""Report queries over the tables in a data directory.

File-based jobs run end to end: the archived lines are staged as text files, the job writes its
counts to a result directory, and that directory is read back as a DataFrame.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatledger.reports import comparison, headers, incremental, jobs, keys
from beatledger.schemas import FIELD_INDEX
from beatledger.sources import count_files
from beatledger.sources.replay import as_report_root, as_text_files
from beatledger.sources.tables import read_table
from beatledger.sources.workspace import new_session_path


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by crime type."""
    return count_files.read_counts(
        spark, _run_on_export(spark, data_dir, jobs.run_type_report)
    )


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by location type."""
    return count_files.read_counts(
        spark, _run_on_export(spark, data_dir, jobs.run_location_report)
    )


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year, dropping lines with an unparseable date."""
    job = partial(jobs.run_year_report, lenient=True)
    return count_files.read_counts(spark, _run_on_export(spark, data_dir, job))


def count_by_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by arrest status."""
    return count_files.read_counts(
        spark, _run_on_export(spark, data_dir, jobs.run_arrest_report)
    )


def arrests_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrests by district."""
    return count_files.read_counts(
        spark, _run_on_export(spark, data_dir, jobs.run_district_report)
    )


def count_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by street block, with each block's line number in the sorted output."""
    job = partial(
        jobs.run_field_report, index=FIELD_INDEX["street_block"], skip_header=True
    )
    return count_files.read_numbered_counts(spark, _run_on_export(spark, data_dir, job))


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type, location, year and arrest reports in a single scan of the export."""
    return count_files.read_reports(
        spark, _run_on_export(spark, data_dir, jobs.run_all_reports)
    )


def sample_then_full_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crime-type counts between the sample and the full export."""
    with (
        as_text_files(read_table(spark, data_dir, "sample_lines")) as sample,
        as_text_files(read_table(spark, data_dir, "incident_lines")) as full,
    ):
        return jobs.run_sample_then_full(
            spark, sample, full, new_session_path(spark, "types")
        )


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all saved key-count pairs and subtotals by report and key."""
    output = new_session_path(spark, "merged")
    with as_report_root(read_table(spark, data_dir, "count_lines")) as source_root:
        jobs.merge_report_roots(spark, [source_root], output)
    return count_files.read_reports(spark, output)


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved count line into a typed row with a validation status."""
    count_lines = read_table(spark, data_dir, "count_lines")
    return count_files.validate_count_lines(
        count_lines.select("line_id", "report", "line")
    )


def compare_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys added, removed or changed between each report's two latest runs."""
    return comparison.compare_latest_runs(read_table(spark, data_dir, "count_lines"))


def incremental_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative crime-type totals as export files are loaded incrementally."""
    lines = read_table(spark, data_dir, "incident_lines")
    return incremental.replay_deliveries(lines, new_session_path(spark, "totals"))


def report_keys_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's grouping key for every report."""
    return keys.trace_keys(read_table(spark, data_dir, "incident_lines"))


def count_by_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four reports from the typed incident table."""
    return keys.count_named_columns(read_table(spark, data_dir, "incident_records"))


def count_by_header_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by location type, resolving the column from each file's header."""
    lines = read_table(spark, data_dir, "incident_lines")
    return headers.count_by_header_name(
        lines, "Location", new_session_path(spark, "skipped_files")
    )


def _run_on_export(
    spark: SparkSession, data_dir: str, job: Callable[[SparkSession, str, str], None]
) -> str:
    output = new_session_path(spark, "result")
    with as_text_files(read_table(spark, data_dir, "incident_lines")) as source:
        job(spark, source, output)
    return output
