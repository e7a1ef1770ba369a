"""Rate, trend and ranking queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.sources.tables import read_table
from beatledger.sources.workspace import new_session_path
from beatledger.trends import blocks, crosstabs, districts, series


def arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrest rate per crime type, per location and per year."""
    return crosstabs.arrest_rates(read_table(spark, data_dir, "incident_lines"))


def yearly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per crime type and year, with their share and year-over-year growth."""
    return crosstabs.yearly_type_trend(read_table(spark, data_dir, "incident_lines"))


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of counts by type, location, year and arrest label."""
    lines = read_table(spark, data_dir, "incident_lines")
    return crosstabs.write_cube(lines, new_session_path(spark, "cube"))


def top_locations_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent locations for each crime type."""
    return crosstabs.top_locations(read_table(spark, data_dir, "incident_lines"))


def type_location_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts per crime type and location with those expected under independence."""
    return crosstabs.type_location_association(
        read_table(spark, data_dir, "incident_lines")
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crime type's distribution by weekday and hour, for shift planning."""
    return series.hour_weekday_profile(read_table(spark, data_dir, "incident_records"))


def monthly_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly incidents per district and type, with twelve-month and year-to-date totals."""
    return series.monthly_rolling_counts(
        read_table(spark, data_dir, "incident_records")
    )


def daily_district_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily incidents per district and flag spikes relative to the previous four weeks."""
    return series.daily_spikes(read_table(spark, data_dir, "incident_records"))


def district_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by yearly incidents per 100,000 residents."""
    return districts.district_rates(
        read_table(spark, data_dir, "incident_records"),
        read_table(spark, data_dir, "districts"),
    )


def adjusted_district_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's arrests with those expected from its mix of crime types and years."""
    return districts.adjusted_arrest_rates(
        read_table(spark, data_dir, "incident_records")
    )


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all street blocks by incident count to show how concentrated incidents are."""
    return blocks.block_concentration(read_table(spark, data_dir, "incident_records"))


def block_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency and frequency of prior incidents on each incident's street block."""
    return blocks.block_repeats(read_table(spark, data_dir, "incident_records"))
