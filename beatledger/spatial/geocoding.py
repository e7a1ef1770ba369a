"""Impute coordinates for incidents that were filed without them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, sqrt, var_pop

from beatledger.functions.geometry import has_coordinates, is_unplaced
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.skew import salted_join


def locate_by_block(incidents: DataFrame) -> DataFrame:
    """Impute missing coordinates with the centroid of the geocoded incidents on the same block.

    `based_on` is the number of those incidents. `spread_m` is their root mean square distance from
    the centroid and indicates how reliable it is. Blocks with no geocoded incidents yield no rows.
    """
    with_block = filter_not_null(incidents, "block_key")
    centroids = (
        with_block.filter(has_coordinates())
        .groupBy("block_key")
        .agg(
            avg("x_m").alias("x_m"),
            avg("y_m").alias("y_m"),
            sqrt(var_pop("x_m") + var_pop("y_m")).alias("spread_m"),
            count("*").alias("based_on"),
        )
    )
    missing_coordinates = with_block.filter(is_unplaced()).select(
        "incident_id", "block_key"
    )
    return salted_join(missing_coordinates, centroids, ["block_key"]).select(
        "incident_id", *centroids.columns
    )
