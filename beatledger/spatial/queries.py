"""Spatial queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.sources.tables import read_table
from beatledger.spatial import emerging, geocoding, grid, near_repeats, nearest, posts


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly incidents on a 250-metre grid with neighbourhood totals, for heat maps."""
    return grid.grid_density(read_table(spark, data_dir, "incident_records"))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-density grid cells into hotspot areas of any shape."""
    return grid.hotspot_areas(read_table(spark, data_dir, "incident_records"))


def hotspot_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's incidents that fall in the previous year's top cells."""
    return grid.hotspot_hit_rates(read_table(spark, data_dir, "incident_records"))


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count same-type incidents within 200 metres in the preceding week."""
    return near_repeats.count_prior_incidents(
        read_table(spark, data_dir, "incident_records")
    )


def fill_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unknown districts from the nearest incident within 500 metres."""
    return nearest.fill_missing_districts(
        read_table(spark, data_dir, "incident_records"),
        read_table(spark, data_dir, "districts"),
    )


def locate_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with the centroid of the incidents on the same street block."""
    return geocoding.locate_by_block(read_table(spark, data_dir, "incident_records"))


def emerging_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where a crime type has recently exceeded its spatial and seasonal baselines."""
    return emerging.find_emerging_clusters(
        read_table(spark, data_dir, "incident_records")
    )


def place_patrol_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place as many patrol posts as there are active districts by clustering the incidents."""
    return posts.place_posts(
        read_table(spark, data_dir, "incident_records"),
        read_table(spark, data_dir, "districts"),
    )
