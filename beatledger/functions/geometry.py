"""Expressions for planar city coordinates, in integer metres east (`x_m`) and north (`y_m`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence

from beatledger.functions.text import as_column


def has_coordinates() -> Column:
    """Check whether an incident has coordinates. Unknown locations are stored as null or (0, 0)."""
    return (col("x_m") > 0) & (col("y_m") > 0)


def is_unplaced() -> Column:
    """Return the null-safe negation of `has_coordinates`, so a null coordinate gives true."""
    return ~has_coordinates().eqNullSafe(True)


def cell_index(coordinate: Column | str, cell_size_m: int) -> Column:
    """Return the index, along one axis, of the square grid cell containing `coordinate`."""
    return floor(as_column(coordinate) / cell_size_m).cast("int")


def grid_cell_columns(
    cell_size_m: int, x: str = "x_m", y: str = "y_m"
) -> dict[str, Column]:
    """Return the `cell_x` and `cell_y` expressions for a point, for use with `withColumns`."""
    return {"cell_x": cell_index(x, cell_size_m), "cell_y": cell_index(y, cell_size_m)}


def explode_cells_in_range(column: str, radius_m: int, cell_size_m: int) -> Column:
    """Generate one row per cell index within `radius_m` of the coordinate in `column`."""
    coordinate = col(column).cast("bigint")
    return explode(
        sequence(
            cell_index(coordinate - radius_m, cell_size_m),
            cell_index(coordinate + radius_m, cell_size_m),
        )
    )


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the exact squared length of an offset given in integer metres."""
    dx, dy = dx.cast("bigint"), dy.cast("bigint")
    return dx * dx + dy * dy


def bounding_box(x: str, y: str) -> list[Column]:
    """Return the `west`, `east`, `south` and `north` aggregates that bound a group of points."""
    return [
        F.min(x).alias("west"),
        F.max(x).alias("east"),
        F.min(y).alias("south"),
        F.max(y).alias("north"),
    ]


def squared_distance_to_box() -> Column:
    """Return the squared distance from (`x_m`, `y_m`) to the nearest point of a bounding box."""
    x, y = col("x_m"), col("y_m")
    return squared_length(
        greatest(col("west") - x, x - col("east"), lit(0)),
        greatest(col("south") - y, y - col("north"), lit(0)),
    )
