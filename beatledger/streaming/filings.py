"""Event-time streaming jobs over newly filed incidents.

An incident may be filed years late and must still be counted, so these streams set no watermark.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.times import day_of, hours, time_slot
from beatledger.operators.aggregates import count_with_arrests
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed
from beatledger.sources.commits import Snapshot
from beatledger.sources.inbox import Inbox
from beatledger.sources.keyed import KeyedTable
from beatledger.sources.layers import TOMBSTONE_COLUMN
from beatledger.streaming.copies import deduplicate_stream
from beatledger.streaming.runner import start_snapshot_stream

BURST_GAP_HOURS = 6

_WEEKS = KeyedTable(
    "weeks",
    "district_id bigint, window_start date, n bigint, arrests bigint",
    ("district_id", "window_start"),
    position="unix_date(window_start)",
)
_BURSTS = KeyedTable(
    "runs",
    "block_key string, first_at timestamp_ntz, last_at timestamp_ntz, n bigint",
    ("block_key", "first_at"),
    position="xxhash64(block_key)",
)


def start_rolling_weeks(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Start a stream that counts filings and arrests per district in seven-day sliding windows.

    Each batch upserts only the new or updated windows into the table under `root`.
    """
    filings = _deduplicate_filings(
        inbox.updates(spark).fillna(False, "arrest"), "district_id", "arrest"
    )
    day = day_of("occurred_at")
    windowed = filings.withColumn(
        "window_start", explode(sequence(date_sub(day, 6), day))
    )

    def upsert_batch(windows: DataFrame, snapshot: Snapshot) -> None:
        _WEEKS.merge(snapshot, windows)

    counts = count_with_arrests(windowed, list(_WEEKS.keys))
    return start_snapshot_stream(counts, inbox, root, upsert_batch, "update")


def read_rolling_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Read the window counts as last committed by `start_rolling_weeks`."""
    return _WEEKS.read(Snapshot(spark, root))


def start_block_bursts(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Start a stream that groups each block's filings into sessions with a six-hour maximum gap.

    Without a watermark, Spark's session windows would have to emit every session in every batch.
    Instead, each batch upserts only the new or extended sessions under `root`, and writes
    tombstones for those merged into another session.
    """
    filings = _deduplicate_filings(inbox.updates(spark), "block_key")
    return start_snapshot_stream(filings, inbox, root, _merge_bursts)


def read_block_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Read the sessions with at least two filings as last committed by `start_block_bursts`."""
    return _BURSTS.read(Snapshot(spark, root)).filter(col("n") >= 2)


def _deduplicate_filings(updates: DataFrame, *required_columns: str) -> DataFrame:
    """Deduplicate by `update_id` the inserts with non-null `occurred_at` and `required_columns`."""
    inserts = filter_not_null(updates, "occurred_at", *required_columns).filter(
        col("change_kind") == "insert"
    )
    return deduplicate_stream(
        inserts.select("update_id", "occurred_at", *required_columns), col("update_id")
    )


def _merge_bursts(filings: DataFrame, snapshot: Snapshot) -> None:
    # Filings in the same six-hour bucket always share a session. Pre-aggregating them limits each
    # block to a few rows per day in the window below, regardless of skew.
    buckets = checkpointed(
        filings.groupBy(
            "block_key", time_slot("occurred_at", BURST_GAP_HOURS).alias("slot")
        )
        .agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            count("*").alias("n"),
        )
        .drop("slot")
    )
    stored_sessions = _BURSTS.read(
        snapshot, only=broadcast_if_small(buckets.select("block_key"))
    )
    intervals = stored_sessions.withColumn("is_new", lit(False)).union(
        buckets.withColumn("is_new", lit(True))
    )

    block_window = Window.partitionBy("block_key").orderBy("first_at", "is_new")
    previous_end = F.max("last_at").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        col("first_at") > previous_end + hours(BURST_GAP_HOURS)
    )
    session_window = Window.partitionBy("block_key", "run")
    changes = (
        intervals.withColumn("opens_run", is_session_start)
        .withColumn("run", count_if("opens_run").over(block_window))
        .withColumns(
            {
                "last_at": F.max("last_at").over(session_window),
                "n": F.sum("n").over(session_window),
                "has_grown": bool_or("is_new").over(session_window),
                TOMBSTONE_COLUMN: ~col("opens_run") & ~col("is_new"),
            }
        )
        .filter((col("opens_run") & col("has_grown")) | col(TOMBSTONE_COLUMN))
    )
    _BURSTS.merge(snapshot, changes.select(*buckets.columns, TOMBSTONE_COLUMN))
