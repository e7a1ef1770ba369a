"""Record linkage for duplicate records of the same event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from beatledger.operators.components import connected_components
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join, salted_join
from beatledger.reports.keys import unpivot_report_keys, with_column_keys


def link_duplicate_records(incidents: DataFrame) -> DataFrame:
    """Map each `incident_id` to its `event_id` (the event's lowest incident ID) and `event_size`.

    Records are linked if they share a case number, or share a block, type and time. Missing
    values never match. Links are transitive, so each event is a connected component.
    """
    return incidents.join(
        _find_linked_records(incidents), "incident_id", "left"
    ).select(
        "incident_id",
        coalesce("event_id", "incident_id").alias("event_id"),
        coalesce("event_size", lit(1)).alias("event_size"),
    )


def count_events(incidents: DataFrame) -> DataFrame:
    """Count raw `records` and deduplicated `events` per key for all four reports.

    Each event is counted under the keys of its record with the lowest `incident_id`.
    """
    records = with_column_keys(incidents).join(
        _find_linked_records(incidents), "incident_id", "left"
    )
    is_first = col("event_id").isNull() | (col("event_id") == col("incident_id"))
    return (
        unpivot_report_keys(records.withColumn("is_first", is_first), keep=["is_first"])
        .groupBy("report", "key")
        .agg(count("*").alias("records"), count_if("is_first").alias("events"))
    )


def _find_linked_records(incidents: DataFrame) -> DataFrame:
    """Return `incident_id`, `event_id` and `event_size` for records with at least one link."""
    case_edges = _build_edges(incidents, ["case_key"])
    scene_edges = _build_edges(incidents, ["occurred_at", "block_key", "type_key"])
    components = connected_components(case_edges.union(scene_edges))
    events = components.groupBy("component").agg(
        F.min("node").alias("event_id"), count("*").alias("event_size")
    )
    linked = salted_join(components, events, ["component"]).withColumnRenamed(
        "node", "incident_id"
    )
    return broadcast_if_small(checkpointed(linked.drop("component")))


def _build_edges(incidents: DataFrame, keys: list[str]) -> DataFrame:
    """Build an edge from each record to the lowest `incident_id` with the same `keys`.

    Each group forms a star graph, which avoids generating all pairs. Most groups have two records,
    so the aggregation already yields their edge. Only larger groups are joined back to the records.
    """
    records = filter_not_null(incidents, *keys).select("incident_id", *keys)
    groups = records.groupBy(*keys).agg(
        F.min("incident_id").alias("a"),
        F.max("incident_id").alias("b"),
        count("*").alias("n"),
    )
    groups = checkpointed(groups.filter(col("n") > 1))
    star_edges = lookup_join(records, groups.filter(col("n") > 2), keys)
    return (
        groups.filter(col("n") == 2)
        .select("a", "b")
        .union(star_edges.select("a", "incident_id"))
    )
