"""Time series aggregations over typed incident records.

Incidents are aggregated before any window function runs, so a window partition holds one row per
hour of the week, month or day, regardless of incident volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hour,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    unix_date,
    weekday,
    when,
    year,
)

from beatledger.functions.numbers import zero_if_null, to_wide_decimal
from beatledger.functions.times import day_of, month_of
from beatledger.operators.aggregates import count_by, fill_gaps, global_aggregate
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed


def hour_weekday_profile(incidents: DataFrame) -> DataFrame:
    """Return each type's incident count and `share` for all 168 hours of the week. Monday is 1."""
    hour_of_week = weekday("occurred_at") * 24 + hour("occurred_at")
    valid_incidents = filter_not_null(incidents, "type_key", "occurred_at")
    counts = count_by(valid_incidents, ["type_key", hour_of_week.alias("slot")])
    return fill_gaps(
        counts, ["type_key"], "slot", sequence(lit(0), lit(7 * 24 - 1))
    ).select(
        "type_key",
        ((col("slot") / 24).cast("int") + 1).alias("weekday"),
        (col("slot") % 24).alias("hour"),
        "n",
        (col("n") / F.sum("n").over(Window.partitionBy("type_key"))).alias("share"),
    )


def monthly_rolling_counts(incidents: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series for each district and type over a shared date range.

    `trailing_12` is null until twelve months are available, and `n_year_before` is null when
    that month precedes the date range. `year_to_date` resets each January.
    """
    group_cols = ["district_id", "type_key"]
    valid_incidents = filter_not_null(incidents, *group_cols, "occurred_at")
    counts = checkpointed(
        count_by(valid_incidents, [*group_cols, month_of("occurred_at").alias("month")])
    )
    months = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    series_window = Window.partitionBy(*group_cols).orderBy("month")
    ytd_window = Window.partitionBy(*group_cols, year("month")).orderBy("month")
    trailing_12 = F.sum("n").over(series_window.rowsBetween(-11, 0))
    return fill_gaps(
        counts, group_cols, "month", global_aggregate(counts, months)
    ).withColumns(
        {
            "trailing_12": when(row_number().over(series_window) >= 12, trailing_12),
            "year_to_date": F.sum("n").over(ytd_window),
            "n_year_before": lag("n", 12).over(series_window),
        }
    )


def daily_spikes(
    incidents: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Flag daily spikes per district using the mean and stddev of the previous `baseline_days`.

    Days without incidents count as 0 in the baseline but are omitted from the output, as are days
    without a full baseline. `is_spike` uses exact integer arithmetic, so a count exactly at the
    z-score threshold is not flagged.
    """
    valid_incidents = filter_not_null(incidents, "district_id", "occurred_at")
    daily_counts = checkpointed(
        count_by(valid_incidents, ["district_id", day_of("occurred_at").alias("day")])
    )
    district_window = Window.partitionBy("district_id").orderBy(unix_date("day"))
    baseline = district_window.rangeBetween(-baseline_days, -1)
    n = to_wide_decimal("n")
    baseline_sums = daily_counts.withColumns(
        {
            "total": zero_if_null(F.sum(n).over(baseline)),
            "squares": zero_if_null(F.sum(n * n).over(baseline)),
        }
    )

    # The excess over the mean is scaled by `baseline_days`, and the variance by its square.
    total = col("total")
    excess = n * baseline_days - total
    scaled_variance = col("squares") * baseline_days - total * total
    is_spike = (
        (n >= min_incidents)
        & (excess > 0)
        & (excess * excess > scaled_variance * z_threshold**2)
    )
    first_day = date_add(global_aggregate(daily_counts, F.min("day")), baseline_days)
    return baseline_sums.filter(col("day") >= first_day).select(
        "district_id",
        "day",
        "n",
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        is_spike.alias("is_spike"),
    )
