"""Queries that run loads and exports on a data directory's tables and read back the output."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.ingest import export, loading, parsing, release, repair
from beatledger.sources.replay import as_text_files
from beatledger.sources.tables import read_table, write_table
from beatledger.sources.workspace import new_session_path


def load_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export into a typed table, quarantining invalid lines."""
    output = new_session_path(spark, "loaded")
    with as_text_files(read_table(spark, data_dir, "incident_lines")) as source:
        loading.load_incidents(spark, source, output)
    return loading.read_loaded_incidents(spark, output).drop("year")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines that fail validation and return them with their rejection reason."""
    lines = read_table(spark, data_dir, "incident_lines")
    quarantine = loading.write_quarantine(lines, new_session_path(spark, "quarantine"))
    return quarantine.select("line_id", "source_file", "reason", "line")


def repair_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected lines automatically and return those that are now ready to load."""
    lines = read_table(spark, data_dir, "incident_lines")
    return repair.repair_lines(parsing.get_rejected_lines(lines))


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export, keeping the latest version of each incident."""
    latest_incidents = loading.latest_versions(
        read_table(spark, data_dir, "incident_lines")
    )
    return write_table(latest_incidents, new_session_path(spark, "latest")).select(
        "incident_id",
        "line_id",
        "occurred_at",
        "primary_type",
        "location_type",
        "arrest",
        "updated_at",
        "n_lines",
        "n_versions",
    )


def export_incident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each typed incident as a correctly quoted CSV line and return the lines."""
    output = new_session_path(spark, "export")
    export.export_incidents(read_table(spark, data_dir, "incident_records"), output)
    return export.read_exported_lines(spark, output)


def release_public_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a k-anonymous table (k = 5) and return how each incident was generalized."""
    incidents = read_table(spark, data_dir, "incident_records")
    return release.release_incidents(incidents, new_session_path(spark, "public"))
