"""Queries that train models on a data directory's earlier incidents and evaluate on later ones."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.models import arrests, beat_groups, crime_types, forecast, retired_types
from beatledger.sources.tables import read_table
from beatledger.sources.workspace import new_session_path

FIRST_SCORED_YEAR = 2023
FORECAST_YEAR = 2024


def predict_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrest probability of incidents from 2023 onwards, training on earlier ones."""
    incidents = read_table(spark, data_dir, "incident_records")
    return arrests.backtest(
        incidents, FIRST_SCORED_YEAR, new_session_path(spark, "arrests")
    )


def predict_type_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict crime type from text for incidents from 2023 onwards or missing a date or type."""
    incidents = read_table(spark, data_dir, "incident_records")
    return crime_types.backtest(
        incidents, FIRST_SCORED_YEAR, new_session_path(spark, "types")
    )


def suggest_type_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retired crime types and their likely successors, to validate the rename mapping."""
    return retired_types.suggest_renames(
        read_table(spark, data_dir, "incident_records"),
        read_table(spark, data_dir, "type_renames"),
    )


def forecast_monthly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly incident counts per crime type for 2024, alongside the actuals."""
    return forecast.forecast_year(
        read_table(spark, data_dir, "incident_records"), FORECAST_YEAR
    )


def cluster_beats_by_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patrol beats into five groups by crime type distribution, for peer comparison."""
    incidents = read_table(spark, data_dir, "incident_records")
    return beat_groups.group_beats(incidents, new_session_path(spark, "mean_mixes"))
