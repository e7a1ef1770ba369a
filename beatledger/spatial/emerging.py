"""Detect emerging space-time clusters for each crime type.

This is a space-time permutation scan (Kulldorff et al., PLoS Medicine 2005) over square zones
of a grid. A zone's expected count is its baseline share of the citywide count for the type in a
recent period, so persistent hotspots and citywide seasonality or trends do not trigger alerts.
The baseline share is the larger of the zone's all-time share and its share at this time of year,
so local seasonality does not trigger alerts either.

Significance uses a tail bound instead of Monte Carlo simulation: the probability of an excess
this large is at most `exp(-score)` (Hoeffding 1963), multiplied by the number of zones and periods
tested for the type (Bonferroni correction). The p-values are therefore conservative.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)

from beatledger.functions.geometry import grid_cell_columns, has_coordinates
from beatledger.functions.times import day_of
from beatledger.operators.aggregates import count_by, union_all
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed
from beatledger.spatial.grid import CELL_COLUMNS, shift_cells, neighbourhood_offsets

_DAYS_PER_YEAR = 365.25

# Minimum fraction of the typical daily incident rate for a date range to count as part of the data.
_MIN_ACTIVITY_RATIO = 0.1


def find_emerging_clusters(
    incidents: DataFrame,
    until: date | None = None,
    period_days: Sequence[int] = (14, 30, 61, 91, 182, 365),
    cell_m: int = 500,
    max_radius: int = 2,
    significance: float = 0.05,
    watch_level: float = 0.0,
) -> DataFrame:
    """Find non-overlapping zones with an excess of one crime type in a period ending on `until`.

    `until` defaults to the last date in the data, ignoring outliers. A zone extends up to
    `max_radius` cells from its centre. It is returned with `is_significant` set if `p_value`,
    which is corrected for multiple testing, is at most `significance`. Zones whose uncorrected
    `local_p_value` is at most `watch_level` are also returned.
    """
    valid_incidents = filter_not_null(incidents, "type_key", "occurred_at").filter(
        has_coordinates()
    )
    valid_incidents = valid_incidents.withColumns(
        {"day": day_of("occurred_at"), **grid_cell_columns(cell_m)}
    )
    last_day = lit(until or _estimate_end_date(valid_incidents)).cast("date")
    cells = checkpointed(_count_cells(valid_incidents, last_day, period_days))

    zones = _score_zones(cells, max_radius, period_days)
    local_p_value = exp(-col("score"))
    zones_per_cell = sum(
        len(neighbourhood_offsets(radius)) for radius in range(max_radius + 1)
    )
    num_tests = col("city_cells") * zones_per_cell * len(period_days)
    p_value = least(local_p_value * num_tests, lit(1.0))
    meets_threshold = (p_value <= significance) | (local_p_value <= watch_level)
    return _select_non_overlapping_zones(
        zones.filter(meets_threshold), max_radius
    ).select(
        "type_key",
        ((col("cell_x") + 0.5) * cell_m).alias("centre_x_m"),
        ((col("cell_y") + 0.5) * cell_m).alias("centre_y_m"),
        ((col("radius") * 2 + 1) * cell_m).alias("side_m"),
        date_sub(last_day, col("days") - 1).alias("first_day"),
        last_day.alias("last_day"),
        col("recent").alias("observed"),
        "expected",
        (col("recent") / col("expected")).alias("relative_risk"),
        "score",
        local_p_value.alias("local_p_value"),
        p_value.alias("p_value"),
        (p_value <= significance).alias("is_significant"),
    )


def _estimate_end_date(incidents: DataFrame) -> date | None:
    """Estimate the last date in the data, treating sparse later incidents as misdated.

    The baseline daily rate comes from the interquartile range of the incident dates. The
    unpartitioned windows hold only one row per day.
    """
    daily_counts = count_by(incidents, "day").withColumn(
        "reached", F.sum("n").over(Window.orderBy("day"))
    )
    global_window = Window.partitionBy()
    daily_counts = daily_counts.withColumn(
        "total", F.max("reached").over(global_window)
    )
    q1_day, q3_day = (
        F.min(when(4 * col("reached") >= quartile * col("total"), col("day"))).over(
            global_window
        )
        for quartile in (1, 3)
    )
    baseline_rate = col("total") / 2 / (datediff(q3_day, q1_day) + 1)
    surplus = col("reached") - _MIN_ACTIVITY_RATIO * baseline_rate * datediff(
        "day", q3_day
    )
    candidates = daily_counts.select(
        "day", surplus.alias("surplus"), q3_day.alias("third")
    ).filter("day >= third")
    return candidates.agg(F.max(struct("surplus", "day"))["day"]).first()[0]


def _count_cells(
    incidents: DataFrame, last_day: Column, period_days: Sequence[int]
) -> DataFrame:
    """Count incidents by type and cell: all-time, per period, and in that season across years."""
    age = col("age")
    return (
        incidents.withColumn("age", datediff(last_day, "day"))
        .filter(age >= 0)
        .groupBy("type_key", *CELL_COLUMNS)
        .agg(
            count("*").alias("ever"),
            *(count_if(age < days).alias(f"recent_{days}") for days in period_days),
            *(
                count_if(age % _DAYS_PER_YEAR < days).alias(f"in_season_{days}")
                for days in period_days
            ),
        )
    )


def _sum_by_period(
    cells: DataFrame, keys: Sequence[str], period_days: Sequence[int]
) -> DataFrame:
    """Sum cell counts by `keys`, then unpivot to one row per period with a recent incident."""
    period_structs = ", ".join(
        f"struct({days} AS days, sum(recent_{days}) AS recent, sum(in_season_{days}) AS in_season)"
        for days in period_days
    )
    return (
        cells.groupBy(*keys)
        .agg(
            count("*").alias("cells"),
            F.sum("ever").alias("ever"),
            expr(f"array({period_structs})").alias("periods"),
        )
        .select(*keys, "cells", "ever", inline("periods"))
        .filter(col("recent") > 0)
    )


def _score_zones(
    cells: DataFrame, max_radius: int, period_days: Sequence[int]
) -> DataFrame:
    """Compute the `expected` count and `score` for each zone and period with a recent incident."""
    city_totals = _sum_by_period(cells, ["type_key"], period_days).withColumnsRenamed(
        {
            column: f"city_{column}"
            for column in ("cells", "ever", "recent", "in_season")
        }
    )
    zone_cells = shift_cells(cells, neighbourhood_offsets(max_radius)).withColumn(
        "radius", explode(sequence("ring", lit(max_radius)))
    )
    zones = _sum_by_period(
        zone_cells, ["type_key", *CELL_COLUMNS, "radius"], period_days
    ).join(city_totals, ["type_key", "days"])
    expected_counts, scores = [], []
    for baseline in ("in_season", "ever"):
        expected = col(baseline) * (col("city_recent") / col(f"city_{baseline}"))
        expected_counts.append(expected)
        scores.append(_log_likelihood_ratio(col("recent"), expected, col(baseline)))
    return zones.withColumns(
        {"expected": greatest(*expected_counts), "score": least(*scores)}
    )


def _log_likelihood_ratio(observed: Column, expected: Column, total: Column) -> Column:
    """Return the log-likelihood ratio of `observed` out of `total`; 0 unless above `expected`."""
    remainder = total - observed
    remainder_term = when(
        remainder > 0, remainder * log(try_divide(remainder, total - expected))
    ).otherwise(0)
    return when(
        observed > expected, observed * log(observed / expected) + remainder_term
    ).otherwise(0)


def _select_non_overlapping_zones(zones: DataFrame, max_radius: int) -> DataFrame:
    """Greedily select non-overlapping zones by highest score, then smallest radius and period.

    Each iteration selects every zone that no remaining higher-priority zone overlaps, then drops
    the zones that overlap those selected.
    """
    priority = struct("score", -col("radius"), -col("days"), *CELL_COLUMNS)
    ranked = zones.select(
        "type_key",
        *CELL_COLUMNS,
        struct(*zones.columns).alias("zone"),
        priority.alias("strength"),
    )
    zone_cells = shift_cells(ranked, neighbourhood_offsets(max_radius)).filter(
        col("ring") <= col("zone.radius")
    )
    zone_cells = checkpointed(zone_cells.select(*ranked.columns))
    cell_window = Window.partitionBy("type_key", *CELL_COLUMNS)
    zone_window = Window.partitionBy("type_key", "strength")
    selected = [zone_cells.limit(0)]
    while not zone_cells.isEmpty():
        flagged = checkpointed(
            zone_cells.withColumn(
                "leads_here", col("strength") == F.max("strength").over(cell_window)
            )
            .withColumn("leads", bool_and("leads_here").over(zone_window))
            .withColumn("is_taken_here", bool_or("leads").over(cell_window))
            .withColumn("is_settled", bool_or("is_taken_here").over(zone_window))
        )
        selected.append(flagged.filter("leads"))
        zone_cells = flagged.filter("NOT is_settled").select(*ranked.columns)
    return union_all(selected).select("zone.*").distinct()
