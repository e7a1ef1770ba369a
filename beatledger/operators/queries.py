"""Queries that run each report step in isolation on the tables in a data directory.

Use them to debug a total by inspecting which lines each step keeps and drops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, size

from beatledger.functions.fields import field
from beatledger.operators import aggregates, records
from beatledger.schemas import FIELD_INDEX
from beatledger.sources import count_files, text
from beatledger.sources.tables import read_table
from beatledger.sources.workspace import new_session_path


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived lines to text files and read them back."""
    path = new_session_path(spark, "export")
    text.write_lines(read_table(spark, data_dir, "incident_lines"), path)
    return text.read_lines(spark, path)


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the lines and drop blank ones."""
    lines = read_table(spark, data_dir, "incident_lines")
    return records.drop_blank_lines(lines).select("line_id", "line")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field count, first field and last field of each line."""
    return _summarize_fields(_split_lines(spark, data_dir))


def require_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lines with enough fields to include the arrest flag."""
    return _summarize_fields(
        records.require_field(_split_lines(spark, data_dir), FIELD_INDEX["arrest"])
    )


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out header lines."""
    return _summarize_fields(records.drop_header(_split_lines(spark, data_dir)))


def select_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower-cased location of each line that has one, before cleaning."""
    index = FIELD_INDEX["location_type"]
    valid_lines = records.require_field(_split_lines(spark, data_dir), index)
    return records.select_field(valid_lines, index).select("line_id", "key")


def clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned location of each line."""
    return records.clean_keys(select_field(spark, data_dir))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year token from each line's date, dropping lines without one."""
    date_text = field(FIELD_INDEX["occurred_at"])
    years = records.extract_year(
        _split_lines(spark, data_dir), date_text, on_error="drop"
    )
    return years.select("line_id", "key")


def label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrest label of each line that has an arrest flag."""
    index = FIELD_INDEX["arrest"]
    valid_lines = records.require_field(_split_lines(spark, data_dir), index)
    return records.label_flag(valid_lines, field(index)).select("line_id", "key")


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed incident records by report channel."""
    incidents = read_table(spark, data_dir, "incident_records")
    return aggregates.count_by(incidents, col("report_channel").alias("key"))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the saved count lines by key across all reports."""
    count_lines = read_table(spark, data_dir, "count_lines")
    return aggregates.sum_by_key(count_files.parse_counts(count_lines))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of the saved count lines in ascending key order."""
    return aggregates.sort_by_key(sum_by_key(spark, data_dir))


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals of the saved count lines to a result directory and read the lines back."""
    path = new_session_path(spark, "result")
    count_files.write_counts(sum_by_key(spark, data_dir), path, single_file=False)
    return text.read_lines(spark, path)


def _split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_fields(drop_blank_lines(spark, data_dir))


def _summarize_fields(split_lines: DataFrame) -> DataFrame:
    return split_lines.select(
        "line_id",
        size("fields").alias("n_fields"),
        field(0).alias("first_field"),
        element_at("fields", -1).alias("last_field"),
    )
