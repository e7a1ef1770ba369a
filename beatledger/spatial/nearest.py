"""Exact nearest-neighbour search, used to impute missing districts."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, min_by, sqrt, struct

from beatledger.functions.geometry import (
    bounding_box,
    cell_index,
    grid_cell_columns,
    explode_cells_in_range,
    has_coordinates,
    squared_distance_to_box,
    squared_length,
)
from beatledger.plans.lineage import written
from beatledger.plans.skew import salted_join
from beatledger.spatial.grid import CELL_COLUMNS

_POINT_COLUMNS = ["x_m", "y_m"]

# Nested grids from coarse to fine, in metres. Each cell size divides the previous one.
_CELL_SIZES = (1024, 256, 64, 16)


def find_nearest_sites(points: DataFrame, sites: DataFrame, radius_m: int) -> DataFrame:
    """Return the nearest `site` within `radius_m`, and its `distance_m`, for each distinct point.

    `sites` has one row per position (`site_x`, `site_y`) with a `site` value. Ties are broken by
    the smallest `site`. Points with no site within the radius are omitted.

    Rather than comparing a point with every nearby site, the search uses successively finer grids
    and prunes the cells that cannot improve on the nearest site found so far. The cost per point
    is therefore independent of site density.
    """
    sites = written(sites)
    candidates = (
        points.withColumn(
            "cell_x", explode_cells_in_range("x_m", radius_m, _CELL_SIZES[0])
        )
        .withColumn("cell_y", explode_cells_in_range("y_m", radius_m, _CELL_SIZES[0]))
        .withColumn("limit", lit(radius_m**2))
    )
    for coarse_m, fine_m in pairwise(_CELL_SIZES):
        candidates = _refine_candidates(candidates, sites, coarse_m, fine_m)

    nearest = F.min(struct(_squared_distance().alias("squared"), "site"))
    return (
        candidates.join(
            sites.withColumns(grid_cell_columns(_CELL_SIZES[-1], "site_x", "site_y")),
            CELL_COLUMNS,
        )
        .filter(_squared_distance() <= col("limit"))
        .groupBy(*_POINT_COLUMNS)
        .agg(
            nearest["site"].alias("site"), sqrt(nearest["squared"]).alias("distance_m")
        )
    )


def fill_missing_districts(
    incidents: DataFrame, districts: DataFrame, radius_m: int = 500
) -> DataFrame:
    """Impute missing or unknown districts from the nearest incident with a valid one (the donor).

    Ties are broken by the smallest `donor_id`. The donor, its district and the distance are null
    for an incident that has no coordinates, or no donor within `radius_m`.
    """
    donor = struct(
        F.min("incident_id").alias("donor_id"),
        min_by("district_id", "incident_id").alias("filled_district_id"),
    )
    donors = (
        incidents.filter(has_coordinates())
        .join(districts, "district_id", "left_semi")
        .groupBy(col("x_m").alias("site_x"), col("y_m").alias("site_y"))
        .agg(donor.alias("site"))
    )
    unmatched = incidents.join(districts, "district_id", "left_anti").select(
        "incident_id", *_POINT_COLUMNS
    )
    nearest = find_nearest_sites(
        unmatched.filter(has_coordinates()).select(*_POINT_COLUMNS).distinct(),
        donors,
        radius_m,
    )
    filled = salted_join(unmatched, nearest, _POINT_COLUMNS, "left")
    return filled.select("incident_id", "site.*", "distance_m")


def _refine_candidates(
    candidates: DataFrame, sites: DataFrame, coarse_m: int, fine_m: int
) -> DataFrame:
    """Replace each point's candidate cells with the subcells that may contain its nearest site.

    `limit` is the squared distance to the nearest site found so far. Each subcell's westernmost
    site serves as a representative to tighten that bound.
    """
    subcells = (
        sites.groupBy(cell_index("site_x", fine_m), cell_index("site_y", fine_m))
        .agg(
            *bounding_box("site_x", "site_y"),
            min_by("site_y", "site_x").alias("site_y")
        )
        .withColumns(
            {"site_x": col("west"), **grid_cell_columns(coarse_m, "west", "south")}
        )
    )
    is_within_bound = squared_distance_to_box() <= col("limit")
    min_squared_distance = F.min(_squared_distance()).over(
        Window.partitionBy(*_POINT_COLUMNS)
    )
    return (
        candidates.join(subcells, CELL_COLUMNS)
        .filter(is_within_bound)
        .withColumn("limit", least("limit", min_squared_distance))
        .filter(is_within_bound)
        .withColumns(grid_cell_columns(fine_m, "west", "south"))
        .select(*_POINT_COLUMNS, *CELL_COLUMNS, "limit")
    )


def _squared_distance():
    return squared_length(col("x_m") - col("site_x"), col("y_m") - col("site_y"))
