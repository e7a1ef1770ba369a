"""Running totals and lag/lead values over ordered groups of any size.

A window function processes each group in a single task. To avoid skew, large groups are first
range-partitioned into *slices*, contiguous ranges of the sort order. The window then runs within
each slice, and a summary with one row per slice carries totals and values across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from beatledger.functions.numbers import zero_if_null
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import find_hot_keys
from beatledger.sources.tables import create_small_dataframe

SLICE_COLUMN = "_slice"


def slice_table(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition all of `df` into slices for `running_totals`."""
    return _with_slice_id(df.repartitionByRange(*order_by))


def running_totals(
    sliced: DataFrame, order_by: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Add cumulative sums of integer expressions across a sliced table, including the current row.

    Only one row of sums per slice is collected to the driver, to compute each slice's offset.
    """
    sums = sliced.groupBy(SLICE_COLUMN).agg(
        *(zero_if_null(F.sum(value)) for value in totals.values())
    )
    offset_rows, acc = [], [0] * len(totals)
    for slice_id, *slice_sums in sorted(sums.collect()):
        offset_rows.append((slice_id, *acc))
        acc = list(map(add, acc, slice_sums))
    columns = [
        (SLICE_COLUMN, dict(sliced.dtypes)[SLICE_COLUMN]),
        *((name, "bigint") for name in totals),
    ]
    offsets = create_small_dataframe(
        sliced.sparkSession, offset_rows, ", ".join(map(" ".join, columns))
    )

    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(name) + F.sum(value).over(window) for name, value in totals.items()
    }
    return (
        sliced.join(broadcast(offsets), SLICE_COLUMN)
        .withColumns(running_sums)
        .drop(SLICE_COLUMN)
    )


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the hot-key groups of `df` into slices for `scan_groups`.

    Other groups are not split, and `df` is returned unchanged if there are no hot keys. The `keys`
    must not be null. `order_by` sorts ascending with nulls first.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df
    is_hot = hot_keys.holds(keys)
    slices = _with_slice_id(
        df.filter(is_hot).repartitionByRange(hot_keys.pieces, *keys, *order_by)
    )
    return df.filter(~is_hot).unionByName(slices, allowMissingColumns=True)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
    peaks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns over each group of a DataFrame prepared by `slice_groups`.

    Each mapping pairs an output column name with its source expression or column:

    - `totals`: the cumulative sum of an expression, including the current row;
    - `before`: the previous non-null value of a column (lag);
    - `after`: the next non-null value of a column (lead);
    - `peaks`: the running maximum of a column, excluding the current row.

    The result can be filtered and scanned again in the same order without another shuffle.
    """
    totals, peaks = totals or {}, peaks or {}
    lag_lead_specs = {
        **{name: ("lag", column) for name, column in (before or {}).items()},
        **{name: ("lead", column) for name, column in (after or {}).items()},
    }
    is_sliced = SLICE_COLUMN in df.columns
    partition_keys = [*keys, SLICE_COLUMN] if is_sliced else list(keys)
    window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    windowed = df.withColumns(
        {
            name: zero_if_null(F.sum(value).over(running_window))
            for name, value in totals.items()
        }
        | {
            name: _nearest_non_null(*spec).over(window)
            for name, spec in lag_lead_specs.items()
        }
        | {name: F.max(column).over(preceding_window) for name, column in peaks.items()}
    )
    if not is_sliced:
        return windowed
    # The numbers of hot keys and slices are bounded, so this summary is too. Checkpointing keeps a
    # later scan from recomputing it, and the broadcast join preserves the sort order for that scan.
    carryover = checkpointed(
        _compute_slice_carryover(df, keys, order_by, totals, lag_lead_specs, peaks)
    )
    return (
        windowed.join(broadcast(carryover), partition_keys, "left")
        .withColumns(
            {name: col(name) + zero_if_null(f"_carried.{name}") for name in totals}
            | {name: coalesce(name, f"_carried.{name}") for name in lag_lead_specs}
            | {name: greatest(name, f"_carried.{name}") for name in peaks}
        )
        .drop("_carried")
    )


def _with_slice_id(partitioned: DataFrame) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give all downstream plans the same slices.
    return checkpointed(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def _nearest_non_null(direction: str, column: str) -> Column:
    return expr(f"{direction}(`{column}`) IGNORE NULLS")


def _compute_slice_carryover(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    lag_lead_specs: Mapping[str, tuple[str, str]],
    peaks: Mapping[str, str],
) -> DataFrame:
    """Compute the totals and values carried into each slice from the other slices in its group."""

    def get_boundary_value(direction: str, column: str) -> Column:
        agg_fn = max_by if direction == "lag" else min_by
        return agg_fn(column, when(col(column).isNotNull(), struct(*order_by)))

    summary = (
        df.filter(col(SLICE_COLUMN).isNotNull())
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                get_boundary_value(*spec).alias(name)
                for name, spec in lag_lead_specs.items()
            ),
            *(F.max(column).alias(name) for name, column in peaks.items()),
        )
    )
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(F.max(name).over(preceding_window).alias(name) for name in peaks),
        *(
            _nearest_non_null(direction, name).over(window).alias(name)
            for name, (direction, _) in lag_lead_specs.items()
        ),
    )
    return summary.select(*keys, SLICE_COLUMN, carryover.alias("_carried"))
