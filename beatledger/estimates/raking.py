"""Weight a biased sample to the full export's totals by raking (iterative proportional fitting)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from beatledger.functions.numbers import zero_if_null
from beatledger.operators.aggregates import count_by
from beatledger.plans.lineage import checkpointed
from beatledger.reports.keys import key_columns, keyed_data_lines

_REPORTS = ("type", "year", "arrest")
_KEYS = key_columns(_REPORTS)
_TYPE, _YEAR, _ARREST = _KEYS


def rake_weights(
    sample_lines: DataFrame, full_lines: DataFrame, passes: int = 20
) -> DataFrame:
    """Compute the per-line `weight` and line count `sample_n` by type, year and arrest label.

    Each pass rescales the weights to the full export's marginal totals by type, then by year, then
    by arrest label. Export lines with a key missing from the sample cannot be represented and are
    excluded from the totals.

    Both inputs are first aggregated to counts per key combination. Each weight is the product of a
    type factor and a year-and-label factor; only the latter is carried between passes.
    """
    if passes < 1:
        raise ValueError("raking needs at least one pass")
    sample_counts = checkpointed(
        _count_combinations(sample_lines).withColumnRenamed("n", "sample_n")
    )
    population_counts = _count_combinations(full_lines)
    for key in _KEYS:
        population_counts = population_counts.join(
            sample_counts.select(key).distinct(), key
        )
    population_counts = checkpointed(population_counts)

    cells = sample_counts
    for key in _KEYS:
        targets = population_counts.groupBy(key).agg(F.sum("n").alias(f"{key}_target"))
        cells = cells.join(targets, key, "left")
    cells = checkpointed(cells.fillna(0))

    scaled = cells.withColumn("factor", lit(1.0))
    for _ in range(passes):
        type_scaled = scaled.withColumn(
            "of_type", _scale_factor(_TYPE, expr("factor * sample_n"))
        )
        factors = checkpointed(_rescale_years_and_labels(type_scaled))
        scaled = cells.join(factors, [_YEAR, _ARREST])
    weights = type_scaled.drop("factor").join(factors, [_YEAR, _ARREST])
    return weights.select(*_KEYS, "sample_n", expr("of_type * factor AS weight"))


def _count_combinations(lines: DataFrame) -> DataFrame:
    return count_by(keyed_data_lines(lines, _REPORTS).dropna(subset=_KEYS), _KEYS)


def _scale_factor(key: str, weighted_count: Column) -> Column:
    """Return the factor that scales the sum of `weighted_count` per `key` value to its target."""
    return zero_if_null(
        try_divide(f"{key}_target", F.sum(weighted_count).over(Window.partitionBy(key)))
    )


def _rescale_years_and_labels(type_scaled: DataFrame) -> DataFrame:
    """Update each `factor`, summing over types first so windows hold only year and label totals."""
    return (
        type_scaled.groupBy(
            _YEAR, _ARREST, f"{_YEAR}_target", f"{_ARREST}_target", "factor"
        )
        .agg(expr("sum(of_type * factor * sample_n) AS mass"))
        .withColumn("of_year", _scale_factor(_YEAR, col("mass")))
        .withColumn("of_label", _scale_factor(_ARREST, expr("mass * of_year")))
        .selectExpr(_YEAR, _ARREST, "factor * of_year * of_label AS factor")
    )
