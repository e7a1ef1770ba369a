"""Incident and arrest rates by police district."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc_nulls_last,
    explode,
    try_divide,
    when,
    year,
)

from beatledger.operators.aggregates import count_with_arrests, global_aggregate
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed


def district_rates(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute yearly incidents per 100,000 residents for all `districts`, ranked within each year.

    Equal rates share a rank. Rate and rank are null for a district without residents.
    """
    valid_incidents = filter_not_null(incidents, "occurred_at").withColumn(
        "year", year("occurred_at")
    )
    counts = count_with_arrests(valid_incidents, ["district_id", "year"])
    counts = checkpointed(counts.join(districts, "district_id", "left_semi"))
    rate = when(col("residents") > 0, col("n") * 100_000.0 / col("residents"))
    rank = F.rank().over(Window.partitionBy("year").orderBy(desc_nulls_last("rate")))
    return (
        districts.withColumn("years", global_aggregate(counts, collect_set("year")))
        .withColumn("year", explode("years"))
        .join(counts, ["district_id", "year"], "left")
        .fillna(0, ["n", "arrests"])
        .withColumn("rate", rate)
        .select(
            "district_id", "year", "district_name", "division", "n", "arrests", "rate"
        )
        .withColumn("rate_rank", when(col("rate").isNotNull(), rank))
    )


def adjusted_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Compare each district's arrests with those expected from its mix of crime types and years.

    Expected arrests use the citywide arrest rate for each incident's type and year. An
    `arrest_ratio` above 1 means more arrests than the district's case mix predicts.
    """
    valid_incidents = filter_not_null(
        incidents, "district_id", "type_key", "occurred_at"
    )
    city_window = Window.partitionBy("type_key", "year")
    city_rate = F.sum("arrests").over(city_window) / F.sum("n").over(city_window)
    return (
        count_with_arrests(
            valid_incidents,
            ["district_id", "type_key", year("occurred_at").alias("year")],
        )
        .withColumn("expected_arrests", col("n") * city_rate)
        .groupBy("district_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "arrests", "expected_arrests"))
        )
        .withColumn("arrest_ratio", try_divide("arrests", "expected_arrests"))
    )
