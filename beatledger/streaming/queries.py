"""Queries that replay a data directory's tables as streams and return the final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatledger.sources.inbox import Inbox
from beatledger.sources.replay import as_feed_inbox, as_line_inbox
from beatledger.sources.tables import read_table
from beatledger.sources.workspace import new_session_path
from beatledger.streaming import exports, filings, follow_ups, incidents
from beatledger.streaming.runner import await_queries


def stream_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four reports incrementally as export files arrive."""
    root = new_session_path(spark, "reports")
    with as_line_inbox(read_table(spark, data_dir, "incident_lines")) as inbox:
        await_queries(exports.start_report_counts(spark, inbox, root))
    return exports.read_report_counts(spark, root)


def stream_load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming lines to a typed table, dropping duplicates and quarantining bad lines."""
    root = new_session_path(spark, "loaded")
    with as_line_inbox(read_table(spark, data_dir, "incident_lines")) as inbox:
        await_queries(exports.start_incident_load(spark, inbox, root))
    return exports.read_streamed_incidents(spark, root).select(
        "line", "incident_id", "occurred_at", "primary_type", "arrest", "updated_at"
    )


def stream_upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every incident in the change feed."""
    root = _replay_feed(spark, data_dir, incidents.start_upserts)
    return incidents.read_upserted(spark, root).select(
        "incident_id",
        "update_id",
        "updated_at",
        "deleted",
        "occurred_at",
        "primary_type",
        "location_type",
        "arrest",
        "district_id",
    )


def stream_corrected_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted incidents and arrests per crime type. Corrections can also lower counts."""
    records = read_table(spark, data_dir, "incident_records")
    root = new_session_path(spark, "published")
    with as_feed_inbox(read_table(spark, data_dir, "incident_updates")) as inbox:
        await_queries(incidents.start_corrected_counts(records, inbox, root))
    return incidents.read_corrected_counts(spark, root)


def stream_rolling_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day counts of new filings per district, including late arrivals."""
    root = _replay_feed(spark, data_dir, filings.start_rolling_weeks)
    return filings.read_rolling_weeks(spark, root)


def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of incidents per street block from out-of-order filings."""
    root = _replay_feed(spark, data_dir, filings.start_block_bursts)
    return filings.read_block_bursts(spark, root)


def stream_arrest_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incidents filed without an arrest to a correction that records one within 30 days."""
    root = _replay_feed(spark, data_dir, follow_ups.start_follow_ups)
    return follow_ups.read_follow_ups(spark, root)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[SparkSession, Inbox, str], StreamingQuery],
) -> str:
    root = new_session_path(spark, "published")
    with as_feed_inbox(read_table(spark, data_dir, "incident_updates")) as inbox:
        await_queries(start_stream(spark, inbox, root))
    return root
