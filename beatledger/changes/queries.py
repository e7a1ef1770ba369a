"""Queries that apply a data directory's change feed to its incident table."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.changes import as_of, audit, history, nowcast, refresh, survival, table
from beatledger.sources.tables import read_table
from beatledger.sources.workspace import new_session_path


def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a stored copy of the incident table and return the result."""
    records, updates = _read_records_and_updates(spark, data_dir)
    root = new_session_path(spark, "incidents")
    table.create_incident_table(records, root)
    table.merge_updates(updates, root)
    return table.read_incidents(spark, root)


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each incident's type, location, arrest flag and district."""
    records, updates = _read_records_and_updates(spark, data_dir)
    return history.write_history(records, updates, new_session_path(spark, "history"))


def refresh_counts_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four reports' counts before and after applying the change feed, with deltas."""
    records, updates = _read_records_and_updates(spark, data_dir)
    root = new_session_path(spark, "reports")
    refresh.save_reports(records, root)
    return refresh.refresh_reports(updates, root)


def type_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and arrests per crime type as of the end of each week."""
    return as_of.compute_weekly_type_counts(*_read_records_and_updates(spark, data_dir))


def reclassification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often incidents are reclassified from one crime type to another."""
    return history.count_reclassifications(*_read_records_and_updates(spark, data_dir))


def audit_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change message, flagged if it is stale, orphaned, conflicting or redundant."""
    return audit.audit_feed(*_read_records_and_updates(spark, data_dir))


def nowcast_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily filings per crime type as of each week, adjusting for late arrivals."""
    return nowcast.nowcast(read_table(spark, data_dir, "incident_updates"))


def time_to_arrest_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative arrest rate per crime type by days since filing."""
    return survival.compute_arrest_curves(
        read_table(spark, data_dir, "incident_updates")
    )


def _read_records_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "incident_records"),
        read_table(spark, data_dir, "incident_updates"),
    )
