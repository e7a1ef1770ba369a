"""Forecast a year of monthly incident counts per crime type as level * growth * seasonality.

- *Level* is the type's total for the previous year. Older years would be misleading, because a
  rename moves all of a type's incidents to another name at once.
- *Growth* is the log-linear trend of the citywide totals over complete years.
- *Seasonality* is each calendar month's share of the type's incidents, shrunk towards the citywide
  share. The fewer incidents a type has, the stronger the shrinkage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    lit,
    log,
    make_date,
    month,
    regr_slope,
    sequence,
    size,
    when,
)

from beatledger.operators.aggregates import count_by, global_aggregate
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed

# Incident count at which per-type and citywide seasonality are weighted equally.
_SEASON_PRIOR = 2_000


def forecast_year(incidents: DataFrame, year: int, trend_years: int = 10) -> DataFrame:
    """Return a `forecast` for each month of `year` and each type observed before that year.

    Only earlier incidents are used for fitting. The result includes `actual` and `n_year_before`
    for evaluation against actuals and a seasonal naive baseline. Growth is fitted on the last
    `trend_years` years so that it tracks the recent trend.
    """
    incident_months = filter_not_null(incidents, "type_key", "occurred_at").select(
        "type_key",
        (F.year("occurred_at") - year).alias("offset"),
        month("occurred_at").alias("month_no"),
    )
    counts = checkpointed(count_by(incident_months, incident_months.columns))
    year_offset = col("offset")
    history = counts.filter(year_offset < 0)
    monthly_totals = counts.groupBy("type_key", "month_no").agg(
        F.sum(when(year_offset == 0, col("n"))).alias("actual"),
        F.sum(when(year_offset == -1, col("n"))).alias("n_year_before"),
        F.sum(when(year_offset < 0, col("n"))).alias("own"),
    )
    months = (
        history.select("type_key")
        .distinct()
        .withColumn("month_no", explode(sequence(lit(1), lit(12))))
        .join(monthly_totals, ["type_key", "month_no"], "left")
        .join(
            history.groupBy("month_no").agg(F.sum("n").alias("city")),
            "month_no",
            "left",
        )
        .fillna(0)
    )

    type_window = Window.partitionBy("type_key")
    city_share = col("city") / F.sum("city").over(type_window)
    seasonality = (col("own") + city_share * _SEASON_PRIOR) / (
        F.sum("own").over(type_window) + _SEASON_PRIOR
    )
    level = F.sum("n_year_before").over(type_window)
    return months.withColumn(
        "growth", _estimate_growth_factor(history, trend_years)
    ).select(
        "type_key",
        make_date(lit(year), "month_no", lit(1)).alias("month"),
        "actual",
        "n_year_before",
        (level * col("growth") * seasonality).alias("forecast"),
    )


def _estimate_growth_factor(history: DataFrame, trend_years: int) -> Column:
    """Estimate the citywide annual growth factor, or return 1 with fewer than two complete years."""
    complete_years = (
        history.filter(col("offset") >= -trend_years)
        .groupBy("offset")
        .agg(F.sum("n").alias("n"), size(collect_set("month_no")).alias("months"))
        .filter(col("months") == 12)
    )
    slope = regr_slope(log("n"), col("offset"))
    return global_aggregate(complete_years, exp(coalesce(slope, lit(0.0))))
