"""Aggregate incidents on a square spatial grid."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    shiftleft,
    struct,
    year,
)

from beatledger.functions.geometry import grid_cell_columns, has_coordinates
from beatledger.functions.numbers import zero_if_null, to_wide_decimal
from beatledger.operators.aggregates import (
    count_by,
    count_with_arrests,
    global_aggregate,
)
from beatledger.operators.components import connected_components
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed

CELL_M = 250
CELL_COLUMNS = ["cell_x", "cell_y"]

# Half of a cell's eight neighbours, so that each adjacent pair is found once.
_FORWARD_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def neighbourhood_offsets(radius: int) -> list[tuple[int, int]]:
    """Return the offsets of all cells within `radius` cells on both axes, including (0, 0)."""
    return list(product(range(-radius, radius + 1), repeat=2))


def shift_cells(cells: DataFrame, offsets: Iterable[tuple[int, int]]) -> DataFrame:
    """Replicate each row to the cells at `offsets`. `ring` is the Chebyshev distance in cells."""
    offset_structs = ", ".join(
        f"struct({east} AS east, {north} AS north)" for east, north in offsets
    )
    return (
        cells.select("*", expr(f"inline(array({offset_structs}))"))
        .withColumns(
            {
                "cell_x": col("cell_x") + col("east"),
                "cell_y": col("cell_y") + col("north"),
                "ring": greatest(F.abs("east"), F.abs("north")),
            }
        )
        .drop("east", "north")
    )


def grid_density(incidents: DataFrame, cell_m: int = CELL_M) -> DataFrame:
    """Count incidents and arrests per year and cell, with the 3x3 total in `neighbourhood_n`.

    Each count is replicated to its nine cells and summed there, which avoids a join and also yields
    the empty cells adjacent to an occupied one.
    """
    counts = count_with_arrests(
        _with_year_and_cell(incidents, cell_m), ["year", *CELL_COLUMNS]
    )
    is_centre = (col("ring") == 0).cast("int")
    return (
        shift_cells(counts, neighbourhood_offsets(1))
        .groupBy("year", *CELL_COLUMNS)
        .agg(
            F.sum(col("n") * is_centre).alias("n"),
            F.sum(col("arrests") * is_centre).alias("arrests"),
            F.sum("n").alias("neighbourhood_n"),
        )
    )


def hotspot_areas(
    incidents: DataFrame, cell_m: int = CELL_M, density_factor: int = 2
) -> DataFrame:
    """Group dense cells that share an edge or corner into connected hotspot areas.

    A cell is dense if its count is at least `density_factor` times the mean of the occupied cells.
    An area is identified by its westernmost, then southernmost cell (`area_x`, `area_y`), and has
    `area_cells` cells with `area_n` incidents.
    """
    cells = checkpointed(
        count_by(
            incidents.filter(has_coordinates()).withColumns(grid_cell_columns(cell_m)),
            CELL_COLUMNS,
        )
    )
    city_totals = global_aggregate(
        cells, struct(count("*").alias("cells"), F.sum("n").alias("n"))
    )
    node_id = shiftleft(col("cell_x").cast("bigint"), 32) + col("cell_y")
    is_dense = (
        to_wide_decimal("n") * city_totals["cells"] >= city_totals["n"] * density_factor
    )
    dense_cells = checkpointed(cells.filter(is_dense).withColumn("node", node_id))

    edges = shift_cells(
        dense_cells.select(*CELL_COLUMNS, col("node").alias("a")), _FORWARD_OFFSETS
    ).join(dense_cells.select(*CELL_COLUMNS, col("node").alias("b")), CELL_COLUMNS)
    members = dense_cells.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    min_cell = F.min(struct(*CELL_COLUMNS))
    areas = members.groupBy("component").agg(
        min_cell["cell_x"].alias("area_x"),
        min_cell["cell_y"].alias("area_y"),
        count("*").alias("area_cells"),
        F.sum("n").alias("area_n"),
    )
    return members.join(areas, "component").drop("component", "node")


def hotspot_hit_rates(
    incidents: DataFrame,
    top_k_values: Sequence[int] = (10, 50, 250),
    cell_m: int = CELL_M,
) -> DataFrame:
    """Backtest how well each year's top k cells predict the next year's incidents.

    Return one row per k (`cells`) for each `year` that follows a year with incidents. `n` counts
    the year's geocoded incidents, `hits` counts those in the previous year's top k cells, and
    `hit_rate` is their share. `best_rate` is the upper bound: the share in the year's own top k.
    """
    counts = checkpointed(
        count_by(_with_year_and_cell(incidents, cell_m), ["year", *CELL_COLUMNS])
    )
    rank = row_number().over(
        Window.partitionBy("year").orderBy(desc("n"), *CELL_COLUMNS)
    )
    top_cells = (
        counts.withColumn("place", rank)
        .filter(col("place") <= max(top_k_values))
        .withColumn("cells", explode(lit(list(top_k_values))))
        .filter(col("place") <= col("cells"))
    )
    hits = (
        top_cells.select((col("year") + 1).alias("year"), *CELL_COLUMNS, "cells")
        .join(counts, ["year", *CELL_COLUMNS], "left")
        .groupBy("year", "cells")
        .agg(zero_if_null(F.sum("n")).alias("hits"))
    )
    max_hits = top_cells.groupBy("year", "cells").agg(F.sum("n").alias("best"))
    return (
        hits.join(max_hits, ["year", "cells"])
        .join(counts.groupBy("year").agg(F.sum("n").alias("n")), "year")
        .selectExpr(
            "year",
            "cells",
            "n",
            "hits",
            "hits / n AS hit_rate",
            "best / n AS best_rate",
        )
    )


def _with_year_and_cell(incidents: DataFrame, cell_m: int) -> DataFrame:
    valid_incidents = filter_not_null(incidents, "occurred_at").filter(
        has_coordinates()
    )
    return valid_incidents.withColumns(
        {"year": year("occurred_at"), **grid_cell_columns(cell_m)}
    )
