"""Data quality and cleansing queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.quality import (
    accounting,
    beats,
    double_entries,
    profiling,
    quoting,
    renames,
    rules,
    spelling,
)
from beatledger.reports.keys import count_reports
from beatledger.sources.tables import read_table
from beatledger.sources.workspace import new_session_path


def quoted_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts of all four reports under plain and quote-aware splitting."""
    return quoting.compare_splits(read_table(spark, data_dir, "incident_lines"))


def report_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count included and dropped lines per file and report, broken down by drop reason."""
    return accounting.count_line_outcomes(read_table(spark, data_dir, "incident_lines"))


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each field position in the raw export."""
    return profiling.profile_fields(read_table(spark, data_dir, "incident_lines"))


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file for header issues, wrong field counts and duplicate lines."""
    return profiling.audit_files(read_table(spark, data_dir, "incident_lines"))


def suggest_key_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare location keys that are likely misspellings of common ones."""
    lines = read_table(spark, data_dir, "incident_lines")
    return spelling.suggest_merges(count_reports(lines, ["location"]))


def validate_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed incident records with missing, invalid or conflicting values, per rule."""
    return rules.validate_incidents(
        read_table(spark, data_dir, "incident_records"),
        read_table(spark, data_dir, "districts"),
        new_session_path(spark, "findings"),
    )


def beat_district_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents whose district differs from the majority district of their beat."""
    return beats.find_district_conflicts(
        read_table(spark, data_dir, "incident_records")
    )


def canonical_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per current crime type name, resolving renames transitively."""
    return renames.count_current_types(
        read_table(spark, data_dir, "incident_records"),
        read_table(spark, data_dir, "type_renames"),
    )


def link_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to its event so that counts can be deduplicated."""
    return double_entries.link_duplicate_records(
        read_table(spark, data_dir, "incident_records")
    )


def count_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records and deduplicated events for all four reports."""
    return double_entries.count_events(read_table(spark, data_dir, "incident_records"))
