"""Streams that apply the change feed to incident state and per-type counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from beatledger.changes.corrections import (
    define_ledger,
    upsert_versions,
    sum_signed_rows,
)
from beatledger.changes.versions import (
    VERSION_COLUMNS,
    updates_to_versions,
    get_latest_versions,
    records_to_versions,
    type_key,
)
from beatledger.operators.aggregates import count_with_arrests
from beatledger.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from beatledger.sources.commits import Snapshot
from beatledger.sources.inbox import Inbox
from beatledger.sources.keyed import KeyedTable
from beatledger.streaming.runner import start_snapshot_stream

_LATEST_INCIDENTS = KeyedTable(
    "incidents",
    f"{INCIDENT_SCHEMA}, update_id bigint, deleted boolean",
    ("incident_id",),
    position="incident_id",
)
_LEDGER = define_ledger("type_key string, arrest boolean")
_COUNTS = "counts"
_COUNTS_SCHEMA = "type_key string, n bigint, arrests bigint"


def start_upserts(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Start a stream that upserts each incident's latest version into a table under `root`.

    The state store holds the latest message per incident, so late-arriving older messages have
    no effect. Each batch merges only the affected incidents. A deleted incident remains as a
    tombstone with its value columns set to null.
    """
    masked_values = {
        column: when(~col("deleted"), col(column))
        for column in INCIDENT_COLUMNS
        if column not in VERSION_COLUMNS
    }
    versions = (
        updates_to_versions(inbox.updates(spark))
        .drop("received_at")
        .withColumns(masked_values)
    )

    def upsert_batch(latest_versions: DataFrame, snapshot: Snapshot) -> None:
        _LATEST_INCIDENTS.merge(snapshot, latest_versions)

    return start_snapshot_stream(
        get_latest_versions(versions), inbox, root, upsert_batch, "update"
    )


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    """Read the 15 incident columns, `update_id` and `deleted` last committed by `start_upserts`."""
    return _LATEST_INCIDENTS.read(Snapshot(spark, root))


def start_corrected_counts(
    records: DataFrame, inbox: Inbox, root: str
) -> StreamingQuery:
    """Start a stream that maintains incident and arrest counts per type under `root`.

    The counts are initialized from `records`, which is read only on the first run. Each batch
    then applies signed deltas for the incidents it changes, including corrections and deletes.
    """
    spark = records.sparkSession
    ledger_cols = [*VERSION_COLUMNS, type_key(), "arrest"]
    initial_snapshot = Snapshot(spark, root)
    if not initial_snapshot.version:
        _LEDGER.merge(
            initial_snapshot, records_to_versions(records).select(*ledger_cols)
        )
        count_with_arrests(records, type_key()).write.parquet(
            initial_snapshot.replace(_COUNTS)
        )
        initial_snapshot.commit()

    def update_counts(versions: DataFrame, snapshot: Snapshot) -> None:
        deltas = sum_signed_rows(
            upsert_versions(snapshot, _LEDGER, versions), "type_key"
        )
        counts = (
            snapshot.read(_COUNTS_SCHEMA, _COUNTS)
            .unionByName(deltas)
            .groupBy("type_key")
            .agg(F.sum("n").alias("n"), F.sum("arrests").alias("arrests"))
        )
        counts.filter(col("n") > 0).write.parquet(snapshot.replace(_COUNTS))

    feed = updates_to_versions(inbox.updates(spark)).select(*ledger_cols)
    return start_snapshot_stream(feed, inbox, root, update_counts)


def read_corrected_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read `type_key`, `n` and `arrests` as last committed by `start_corrected_counts`."""
    return Snapshot(spark, root).read(_COUNTS_SCHEMA, _COUNTS)
