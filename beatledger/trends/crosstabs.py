"""Cross-tabulations of the four report keys, computed directly from raw lines.

Header lines are excluded. Each function scans the lines once, then works on the aggregated counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, row_number, try_divide

from beatledger.functions.fields import ARRESTED
from beatledger.functions.text import ALL_KEYS, NO_KEY
from beatledger.operators.aggregates import (
    count_by,
    count_with_arrests,
    fill_gaps,
    global_aggregate,
)
from beatledger.plans.lineage import checkpointed
from beatledger.reports.keys import unpivot_report_keys, key_columns, keyed_data_lines
from beatledger.sources.files import resolve_save_mode
from beatledger.sources.tables import write_table


def arrest_rates(lines: DataFrame) -> DataFrame:
    """Compute line count, arrests and `arrest_rate` per `dimension` and `key`.

    The dimensions are type, location and year.
    """
    flagged = (
        keyed_data_lines(lines)
        .filter(col("arrest_key").isNotNull())
        .withColumn("arrest", col("arrest_key") == ARRESTED)
    )
    unpivoted = unpivot_report_keys(
        flagged, ["type", "location", "year"], keep=["arrest"]
    )
    counts = count_with_arrests(unpivoted, [col("report").alias("dimension"), "key"])
    return counts.withColumn("arrest_rate", col("arrests") / col("n"))


def yearly_type_trend(lines: DataFrame) -> DataFrame:
    """Count lines for every type and four-digit year, with the type's `share` of the year.

    `previous_n` and `growth` refer to the previous calendar year, if the data covers it.
    """
    valid_lines = keyed_data_lines(lines, ["type", "year"]).filter(
        col("type_key").isNotNull() & col("year_key").rlike(r"\A[0-9]{4}\z")
    )
    year = col("year_key").try_cast("int").alias("year")
    counts = checkpointed(count_by(valid_lines, ["type_key", year]))
    yearly_totals = counts.groupBy("year").agg(F.sum("n").alias("year_n"))
    previous_year_window = (
        Window.partitionBy("type_key").orderBy("year").rangeBetween(-1, -1)
    )
    n, previous_n = col("n"), col("previous_n")
    return (
        fill_gaps(
            counts, ["type_key"], "year", global_aggregate(counts, collect_set("year"))
        )
        .withColumn("previous_n", F.sum("n").over(previous_year_window))
        .join(yearly_totals, "year")
        .select(
            "type_key",
            "year",
            "n",
            (n / col("year_n")).alias("share"),
            "previous_n",
            try_divide(n - previous_n, previous_n).alias("growth"),
        )
    )


def incident_cube(lines: DataFrame) -> DataFrame:
    """Count lines for every combination of the four keys, with all subtotals.

    A key that a report drops appears as `NONE`, and a rolled-up key as `ALL`. Lines are
    pre-aggregated so that the sixteen grouping sets expand the counts rather than the raw lines.
    """
    base_counts = count_by(keyed_data_lines(lines), key_columns()).fillna(NO_KEY)
    return base_counts.cube(*key_columns()).agg(F.sum("n").alias("n")).fillna(ALL_KEYS)


def write_cube(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the result of `incident_cube` and return it."""
    mode = resolve_save_mode(lines.sparkSession, path, replace=True)
    return write_table(incident_cube(lines), path, mode)


def top_locations(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each type's `top_n` most frequent locations, with `rank` and `share` of the type."""
    pair_counts = _count_pairs(lines)
    # Filtering on the rank lets each task shuffle only its local top N rows.
    rank_window = Window.partitionBy("type_key").orderBy(desc("n"), "location_key")
    return (
        pair_counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .join(_marginal_totals(pair_counts, "type"), "type_key")
        .withColumn("share", col("n") / col("type_n"))
        .select("type_key", "rank", "location_key", "n", "share")
    )


def type_location_association(lines: DataFrame) -> DataFrame:
    """Compare each (type, location) count with its expected count under independence.

    `lift` is `n / expected`, and `share_of_location` is the type's fraction of the location total.
    """
    pair_counts = _count_pairs(lines)
    expected = (
        col("type_n").cast("double")
        * col("location_n")
        / global_aggregate(pair_counts, F.sum("n"))
    )
    return (
        pair_counts.join(_marginal_totals(pair_counts, "location"), "location_key")
        .join(_marginal_totals(pair_counts, "type"), "type_key")
        .withColumn("expected", expected)
        .select(
            "type_key",
            "location_key",
            "n",
            "expected",
            (col("n") / col("expected")).alias("lift"),
            (col("n") / col("location_n")).alias("share_of_location"),
        )
    )


def _count_pairs(lines: DataFrame) -> DataFrame:
    keys = ["type_key", "location_key"]
    keyed_lines = keyed_data_lines(lines, ["type", "location"]).dropna(subset=keys)
    return checkpointed(count_by(keyed_lines, keys))


def _marginal_totals(pair_counts: DataFrame, dimension: str) -> DataFrame:
    return pair_counts.groupBy(f"{dimension}_key").agg(
        F.sum("n").alias(f"{dimension}_n")
    )
