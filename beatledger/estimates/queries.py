"""Sampling and estimation queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.estimates import raking, sampling, sketches
from beatledger.sources.tables import read_table, write_table
from beatledger.sources.workspace import new_session_path


def draw_sample_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a reproducible random sample of 10,000 lines from the full export."""
    lines = read_table(spark, data_dir, "incident_lines")
    return sampling.write_sample_file(lines, new_session_path(spark, "sample"))


def estimate_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts per crime type from a 10% random sample, with margins of error."""
    return sampling.estimate_type_counts(read_table(spark, data_dir, "incident_lines"))


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cases per crime type and year."""
    summaries = sketches.summarise_cases(read_table(spark, data_dir, "incident_lines"))
    return sketches.estimate_cases(
        write_table(summaries, new_session_path(spark, "case_summaries"))
    )


def approx_heavy_block_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent pairs of street block and crime type (heavy hitters) in the export."""
    return sketches.find_frequent_block_types(
        read_table(spark, data_dir, "incident_lines")
    )


def approx_update_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate update delay quantiles per district, to show when counts become stable."""
    return sketches.compute_update_delay_quantiles(
        read_table(spark, data_dir, "incident_records")
    )


def rake_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that calibrate the sample to the full export's marginal totals."""
    return raking.rake_weights(
        read_table(spark, data_dir, "sample_lines"),
        read_table(spark, data_dir, "incident_lines"),
    )
