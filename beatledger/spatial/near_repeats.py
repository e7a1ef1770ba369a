"""Compute exact counts of prior incidents near each incident without a full self-join.

Incidents with the same type, coordinates and timestamp are first aggregated into a weighted event,
keyed by `moment_id`. Each event then probes the surrounding grid cells for source events, in the
time buckets that overlap its lookback window:

- a sparse cell's sources are compared pairwise with the probe;
- a dense cell is swept by one task, where the cost per probe is independent of density;
- a cell too large for one task has its sources and probes hash-partitioned into shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from beatledger.functions.geometry import (
    bounding_box,
    grid_cell_columns,
    explode_cells_in_range,
    has_coordinates,
    squared_distance_to_box,
    squared_length,
)
from beatledger.functions.times import hours, time_slot
from beatledger.operators.aggregates import union_all
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed, written
from beatledger.plans.shipping import ship_package
from beatledger.plans.skew import lookup_join, salted_join
from beatledger.spatial.sweep import Points, sweep

_MOMENT_KEYS = ["occurred_at", "x_m", "y_m", "type_key"]
_CELL_KEYS = ["type_key", "period", "cell_x", "cell_y"]

# Shuffling a probe costs as much as a hundred comparisons, so cells are large in space and time.
_CELL_M = 1024
_SPANS_PER_PERIOD = 2


def count_prior_incidents(
    incidents: DataFrame,
    radius_m: int = 200,
    lookback_hours: int = 168,
    crowd: int = 256,
    shard_rows: int = 1_000_000,
) -> DataFrame:
    """Return each geocoded incident's count of prior incidents and their latest timestamp.

    A prior incident, counted in `forerunners`, has the same type, lies within `radius_m` and is
    strictly earlier by at most `lookback_hours`. A cell with more than `crowd` events is treated
    as dense, and each task handles about `shard_rows` of its sources and as many of its probes.
    Neither tuning parameter affects the result.
    """
    valid_incidents = (
        filter_not_null(incidents, *_MOMENT_KEYS)
        .filter(has_coordinates())
        .select("incident_id", *_MOMENT_KEYS)
    )
    events = written(
        valid_incidents.groupBy(*_MOMENT_KEYS).agg(
            F.min("incident_id").alias("moment_id"), count("*").alias("n")
        )
    )
    totals = (
        _search_prior_incidents(events, radius_m, lookback_hours, crowd, shard_rows)
        .groupBy("moment_id")
        .agg(
            F.sum("n").alias("forerunners"),
            F.max("source_at").alias("latest_forerunner_at"),
        )
    )
    with_totals = salted_join(
        _assign_moment_ids(valid_incidents, events), totals, ["moment_id"], "left"
    )
    return with_totals.drop("moment_id").fillna(0, "forerunners")


def _assign_moment_ids(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each incident its `moment_id`. Only events with multiple incidents need a join."""
    columns = ["incident_id", "type_key", "moment_id"]
    singletons = events.filter(col("n") == 1).withColumn(
        "incident_id", col("moment_id")
    )
    group_members = lookup_join(incidents, events.filter(col("n") > 1), _MOMENT_KEYS)
    return singletons.select(columns).union(checkpointed(group_members.select(columns)))


def _search_prior_incidents(
    events: DataFrame,
    radius_m: int,
    lookback_hours: int,
    dense_threshold: int,
    shard_rows: int,
) -> DataFrame:
    """Return partial results per `moment_id`: prior incident count `n` and latest `source_at`."""
    period_hours = lookback_hours * _SPANS_PER_PERIOD
    period = time_slot("occurred_at", period_hours)
    sources = (
        events.drop("moment_id")
        .withColumns({"period": period, **grid_cell_columns(_CELL_M)})
        .withColumnsRenamed(
            {"x_m": "source_x", "y_m": "source_y", "occurred_at": "source_at"}
        )
    )
    probes = (
        events.drop("n")
        .withColumn("since", col("occurred_at") - hours(lookback_hours))
        .withColumn(
            "period", explode(sequence(time_slot("since", period_hours), period))
        )
        .withColumn("cell_x", explode_cells_in_range("x_m", radius_m, _CELL_M))
        .withColumn("cell_y", explode_cells_in_range("y_m", radius_m, _CELL_M))
    )
    bbox = bounding_box("source_x", "source_y")
    cells = sources.groupBy(*_CELL_KEYS).agg(count("*").alias("sources"), *bbox)
    dense_cells = checkpointed(cells.filter(col("sources") > dense_threshold))
    if dense_cells.isEmpty():
        return _compare_pairwise(probes, sources, radius_m)

    sparse_inputs = (
        lookup_join(side, dense_cells, _CELL_KEYS, "left_anti")
        for side in (probes, sources)
    )
    dense_probes = lookup_join(probes, dense_cells, _CELL_KEYS).filter(
        squared_distance_to_box() <= radius_m**2
    )
    dense_probes = written(dense_probes.select(*probes.columns, "sources"))
    return _compare_pairwise(*sparse_inputs, radius_m).union(
        _sweep_cells(dense_probes, sources, radius_m, shard_rows)
    )


def _compare_pairwise(
    probes: DataFrame, sources: DataFrame, radius_m: int
) -> DataFrame:
    """Join each probe to the sources in its sparse cell and filter by time and distance."""
    squared_distance = squared_length(
        col("x_m") - col("source_x"), col("y_m") - col("source_y")
    )
    is_in_lookback = expr("source_at >= since AND source_at < occurred_at")
    # The join sorts much faster when its leading key distinguishes the cells.
    cell_hash = xxhash64(*_CELL_KEYS)
    return (
        probes.withColumn("spread", cell_hash)
        .join(sources.withColumn("spread", cell_hash), ["spread", *_CELL_KEYS])
        .filter(is_in_lookback & (squared_distance <= radius_m**2))
        .select("moment_id", "n", "source_at")
    )


def _sweep_cells(
    probes: DataFrame, sources: DataFrame, radius_m: int, shard_rows: int
) -> DataFrame:
    """Run the sweep on every pair of probe shard and source shard within each cell."""

    def hash_to_shard(count_column: str, *hash_columns: str) -> Column:
        return pmod(xxhash64(*hash_columns), ceil(col(count_column) / shard_rows))

    def explode_shards(count_column: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_column) / shard_rows) - 1))

    cell_counts = checkpointed(
        probes.groupBy(*_CELL_KEYS, "sources").agg(count("*").alias("probes"))
    )
    sharded_probes = (
        lookup_join(probes.drop("sources"), cell_counts, _CELL_KEYS)
        .withColumn("probe_shard", hash_to_shard("probes", "moment_id"))
        .withColumn("source_shard", explode_shards("sources"))
    )
    sharded_sources = (
        lookup_join(sources, cell_counts, _CELL_KEYS)
        .withColumn(
            "source_shard",
            hash_to_shard("sources", "source_at", "source_x", "source_y"),
        )
        .withColumn("probe_shard", explode_shards("probes"))
    )
    ship_package(probes.sparkSession)
    return (
        union_all([sharded_probes, sharded_sources])
        .drop("probes", "sources")
        .groupBy(*_CELL_KEYS, "probe_shard", "source_shard")
        .applyInArrow(
            lambda shard: _sweep_shard(shard, radius_m),
            "moment_id bigint, n bigint, source_at timestamp_ntz",
        )
    )


def _sweep_shard(shard: pa.Table, radius_m: int) -> pa.Table:
    def to_points(table: pa.Table, x_column: str, y_column: str) -> Points:
        return Points(
            *(table[axis].to_numpy().astype(np.int64) for axis in (x_column, y_column))
        )

    probes = shard.filter(shard["moment_id"].is_valid())
    sources = shard.filter(shard["moment_id"].is_null()).sort_by("source_at")
    if not len(sources):
        return sources.select(["moment_id", "n", "source_at"])
    timestamps = sources["source_at"].to_numpy()
    index_ranges = np.searchsorted(
        timestamps, [probes[bound].to_numpy() for bound in ("since", "occurred_at")]
    )
    counts, latest_indexes = sweep(
        to_points(sources, "source_x", "source_y"),
        sources["n"].to_numpy(),
        to_points(probes, "x_m", "y_m"),
        index_ranges,
        radius_m,
    )
    results = {
        "moment_id": probes["moment_id"],
        "n": counts,
        "source_at": timestamps[latest_indexes],
    }
    return pa.table(results).filter(counts > 0)
