"""Match incidents filed without an arrest to the correction that records one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.times import hours, seconds_between
from beatledger.operators.aggregates import union_all
from beatledger.operators.ordered import scan_groups, slice_groups
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed
from beatledger.sources.commits import Snapshot
from beatledger.sources.inbox import Inbox
from beatledger.sources.keyed import KeyedTable
from beatledger.streaming.runner import start_snapshot_stream

FOLLOW_UP_HOURS = 30 * 24

# Stores both filings and arrests. `matched_at` is the time of a filing's current matching arrest.
_MESSAGES = KeyedTable(
    "messages",
    "incident_id bigint, update_id bigint, updated_at timestamp_ntz, is_arrest boolean, "
    "matched_at timestamp_ntz",
    ("incident_id", "update_id"),
    position="incident_id",
)


def start_follow_ups(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Start a stream that matches each non-arrest filing to its earliest arrest within 30 days.

    Results are maintained under `root`. Messages may arrive out of order and arbitrarily late.
    A stream-stream join would pair every filing of an incident with every arrest, so the
    incident's messages are sorted instead and each filing is matched to the next arrest.
    """
    change_kind = col("change_kind")
    is_arrest = col("arrest").eqNullSafe(True)
    messages = (
        inbox.updates(spark)
        .filter(
            ((change_kind == "insert") & ~is_arrest)
            | ((change_kind == "update") & is_arrest)
        )
        .select("incident_id", "update_id", "updated_at", is_arrest.alias("is_arrest"))
    )
    return start_snapshot_stream(messages, inbox, root, _match_follow_ups)


def read_follow_ups(spark: SparkSession, root: str) -> DataFrame:
    """Return each filing with `arrest_recorded_at` and `wait_seconds`, both null if unmatched."""
    filings = _MESSAGES.read(Snapshot(spark, root)).filter(~col("is_arrest"))
    return filings.select(
        "update_id",
        "incident_id",
        col("updated_at").alias("filed_at"),
        col("matched_at").alias("arrest_recorded_at"),
        seconds_between("updated_at", "matched_at").alias("wait_seconds"),
    )


def _match_follow_ups(batch: DataFrame, snapshot: Snapshot) -> None:
    """Stage an upsert of the batch's new messages and any stored filings whose match changed."""
    incoming = checkpointed(batch.distinct())
    stored = _MESSAGES.read(
        snapshot, only=broadcast_if_small(incoming.select("incident_id"))
    )
    messages = checkpointed(
        union_all([stored.withColumn("is_stored", lit(True)), incoming])
        .groupBy(*incoming.columns)
        .agg(
            F.max("matched_at").alias("published_at"),
            F.max("is_stored").isNull().alias("is_new"),
        )
        .withColumn("arrest_at", when(col("is_arrest"), col("updated_at")))
    )
    group_cols = ["incident_id"]
    order_cols = ["updated_at", "is_arrest", "update_id"]
    is_within_window = col("next") <= col("updated_at") + hours(FOLLOW_UP_HOURS)
    changes = (
        scan_groups(
            slice_groups(messages, group_cols, order_cols),
            group_cols,
            order_cols,
            after={"next": "arrest_at"},
        )
        .withColumn(
            "matched_at", when(~col("is_arrest") & is_within_window, col("next"))
        )
        .filter(col("is_new") | ~col("matched_at").eqNullSafe(col("published_at")))
    )
    _MESSAGES.merge(snapshot, changes.select(*incoming.columns, "matched_at"))
