"""Report jobs that read text files and write result directories.

A result directory is complete only once Spark has written its `_SUCCESS` marker, so partial
output from a failed or interrupted job cannot be mistaken for a result.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatledger.operators.aggregates import (
    global_aggregate,
    align_counts,
    sum_by_key,
    union_all,
)
from beatledger.plans.concurrency import attempt_concurrently
from beatledger.plans.lineage import checkpointed
from beatledger.reports import counts
from beatledger.reports.keys import REPORTS, count_reports
from beatledger.sources.count_files import (
    parse_counts,
    read_counts,
    read_reports,
    report_folder,
    write_counts,
    write_reports,
)
from beatledger.sources.files import is_complete, resolve_save_mode, require_not_exists
from beatledger.sources.text import read_lines

log = logging.getLogger(__name__)

Report = Callable[[DataFrame], DataFrame]


class ReportsFailed(RuntimeError):
    """Raised when some reports in a run could not be written. The others are complete."""


def run_report(
    spark: SparkSession, report: Report, source: str, output: str, replace: bool = False
) -> None:
    """Apply `report` to the lines at `source` and write a single sorted file under `output`."""
    mode = resolve_save_mode(spark, output, replace, [source])
    write_counts(report(read_lines(spark, source)), output, mode)


def run_type_report(spark: SparkSession, source: str, output: str) -> None:
    """Write incident counts by crime type to a new directory."""
    run_report(spark, counts.count_by_type, source, output)


def run_location_report(spark: SparkSession, source: str, output: str) -> None:
    """Write incident counts by location type to a new directory."""
    run_report(spark, counts.count_by_location, source, output)


def run_year_report(
    spark: SparkSession, source: str, output: str, lenient: bool = False
) -> None:
    """Write incident counts by year to a new directory.

    An unparseable date fails the job. If `lenient` is set, the line is dropped instead.
    """
    report = partial(counts.count_by_year, on_error="drop" if lenient else "fail")
    run_report(spark, report, source, output)


def run_arrest_report(spark: SparkSession, source: str, output: str) -> None:
    """Write incident counts by arrest status, overwriting any previous result."""
    run_report(spark, counts.count_by_arrest, source, output, replace=True)


def run_district_report(spark: SparkSession, source: str, output: str) -> None:
    """Write arrest counts by district to a new directory."""
    run_report(spark, counts.arrests_by_district, source, output)


def run_field_report(
    spark: SparkSession,
    source: str,
    output: str,
    index: int,
    sep: str = ",",
    skip_header: bool = False,
    replace: bool = False,
    files: int | None = None,
) -> None:
    """Write line counts by the field at `index`, globally sorted across the part files.

    `files` defaults to one per cluster core, with a minimum of two.
    """
    mode = resolve_save_mode(spark, output, replace, [source])
    result = counts.count_by_field(read_lines(spark, source), index, sep, skip_header)
    files = files or max(spark.sparkContext.defaultParallelism, 2)
    write_counts(result, output, mode, single_file=False, files=files)


def run_sample_then_full(
    spark: SparkSession, sample: str, full: str, output: str
) -> DataFrame:
    """Run the crime-type report on a sample and, if it succeeds, on the full export.

    Results are written to the new directories `sample` and `full` under `output`. Returns both
    sets of counts aligned by key, with each key's share of the respective total.
    """
    sample_output = f"{output}/sample"
    full_output = f"{output}/full"
    require_not_exists(spark, full_output)
    run_type_report(spark, sample, sample_output)
    run_type_report(spark, full, full_output)
    sample_df = read_counts(spark, sample_output)
    full_df = read_counts(spark, full_output)
    return align_counts(["key"], sample_n=sample_df, full_n=full_df).withColumns(
        {
            "sample_share": col("sample_n") / global_aggregate(sample_df, F.sum("n")),
            "full_share": col("full_n") / global_aggregate(full_df, F.sum("n")),
        }
    )


def run_all_reports(
    spark: SparkSession, source: str, root: str, reports: Sequence[str] = REPORTS
) -> None:
    """Write `reports` to a report root from a single scan of the export.

    Completed reports are skipped, so rerunning the job resumes it. Lines with an unparseable
    date are excluded from the year report. If one report fails to write, the others are still
    written and `ReportsFailed` is raised at the end.
    """
    if unknown := sorted(set(reports) - set(REPORTS)):
        raise ValueError(f"unknown reports {unknown}; choose from {list(REPORTS)}")
    report_dirs = {report: report_folder(root, report) for report in reports}
    pending = [
        report for report, path in report_dirs.items() if not is_complete(spark, path)
    ]
    if not pending:
        return
    totals = checkpointed(count_reports(read_lines(spark, source), pending))

    def write_report(report: str) -> None:
        mode = resolve_save_mode(
            spark, report_dirs[report], replace=True, sources=[source]
        )
        report_counts = totals.filter(col("report") == report)
        write_counts(report_counts, report_dirs[report], mode, single_file=False)

    futures = attempt_concurrently(
        spark, *(partial(write_report, report) for report in pending)
    )
    failed = []
    for report, future in zip(pending, futures):
        if error := future.exception():
            log.error("the %s report failed", report, exc_info=error)
            failed.append(report)
    if failed:
        raise ReportsFailed(f"failed reports: {', '.join(failed)}")


def merge_count_files(spark: SparkSession, sources: Sequence[str], output: str) -> None:
    """Sum one report's count files by key into a new directory, skipping malformed lines."""
    require_not_exists(spark, output)
    totals = sum_by_key(parse_counts(read_lines(spark, sources)))
    write_counts(totals, output, single_file=False)


def merge_report_roots(
    spark: SparkSession, sources: Sequence[str], output: str
) -> None:
    """Sum several report roots by report and key into a new root, skipping malformed lines."""
    require_not_exists(spark, output)
    source_counts = union_all(read_reports(spark, source) for source in sources)
    write_reports(
        sum_by_key(source_counts, ["report", "key"]), output, single_file=False
    )
