"""Streaming jobs over incoming export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.text import fingerprint
from beatledger.ingest.loading import INCIDENTS, QUARANTINE, QUARANTINE_SCHEMA
from beatledger.ingest.parsing import validate_lines, parse_accepted_lines
from beatledger.plans.concurrency import run_concurrently
from beatledger.plans.lineage import cached
from beatledger.reports.keys import count_reports
from beatledger.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from beatledger.sources.commits import Snapshot, load_existing_snapshot
from beatledger.sources.inbox import Inbox
from beatledger.sources.keyed import KeyedTable
from beatledger.sources.text import with_source_file
from beatledger.streaming.runner import start_snapshot_stream
from beatledger.streaming.seen import record_seen_keys, unseen_lines

_REPORTS = KeyedTable(
    "reports",
    "report string, key string, n bigint",
    ("report", "key"),
    "xxhash64(report, key)",
)


def start_report_counts(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Start a stream that updates the four reports under `root`, committing after each batch.

    The state is one count per key, and each batch upserts only the totals that changed. Lines with
    an invalid date are excluded from the year report.
    """

    def upsert_batch(totals: DataFrame, snapshot: Snapshot) -> None:
        _REPORTS.merge(snapshot, totals)

    return start_snapshot_stream(
        count_reports(inbox.lines(spark)), inbox, root, upsert_batch, "update"
    )


def read_report_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read `report`, `key` and `n` as last committed by `start_report_counts`."""
    return _REPORTS.read(load_existing_snapshot(spark, root))


def start_incident_load(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Start a stream that appends incoming lines to the incident or quarantine table under `root`.

    Each batch is read and validated once, and both outputs are appended in a single commit.
    Accepted lines are deduplicated by text across all batches. Rejected lines are all kept.
    """
    return start_snapshot_stream(
        with_source_file(inbox.lines(spark)), inbox, root, _load_batch
    )


def read_streamed_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Read the trimmed `line` and the 15 incident columns written by `start_incident_load`."""
    return Snapshot(spark, root).read(f"line string, {INCIDENT_SCHEMA}", INCIDENTS)


def read_streamed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines rejected by `start_incident_load`, with their source file and reason."""
    return Snapshot(spark, root).read(QUARANTINE_SCHEMA, QUARANTINE)


def _load_batch(lines: DataFrame, snapshot: Snapshot) -> None:
    output_line = expr("if(reason IS NULL, text, line) AS line")
    validated = validate_lines(lines).select(
        "source_file", output_line, "reason", "incident_id"
    )
    with cached(validated.withColumn("digest", fingerprint("line"))) as batch:
        accepted = batch.filter("reason IS NULL").select(
            "incident_id", "digest", "line"
        )
        rejected = batch.filter("reason IS NOT NULL").drop("incident_id", "digest")
        incidents_path = snapshot.extend(INCIDENTS)
        quarantine_path = snapshot.extend(QUARANTINE)
        with unseen_lines(snapshot, accepted) as new_lines:
            incidents = parse_accepted_lines(new_lines, "line").select(
                "line", *INCIDENT_COLUMNS
            )
            run_concurrently(
                snapshot.spark,
                lambda: incidents.write.parquet(incidents_path),
                lambda: rejected.write.parquet(quarantine_path),
            )
            record_seen_keys(snapshot, new_lines)
