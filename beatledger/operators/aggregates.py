"""Count and sum aggregations by key.

Every aggregate here uses map-side partial aggregation before the shuffle, so a skewed key costs
no more than any other.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    explode,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
)

from beatledger.functions.numbers import (
    to_bigint_checked,
    zero_if_null,
    to_wide_decimal,
)

Keys = Column | str | list[Column | str]


def count_by(df: DataFrame, key: Keys = "key") -> DataFrame:
    """Return the row count `n` for each distinct value of `key`."""
    return df.groupBy(key).agg(count("*").alias("n"))


def count_with_arrests(incidents: DataFrame, key: Keys) -> DataFrame:
    """Count all rows (`n`) and rows where `arrest` is true (`arrests`) for each key."""
    return incidents.groupBy(key).agg(
        count("*").alias("n"), count_if("arrest").alias("arrests")
    )


def sum_by_key(
    df: DataFrame, key: Keys = "key", value: Column | str = "n"
) -> DataFrame:
    """Sum the signed integers in `value` for each key as `n`, keeping zero totals.

    The output is valid input, so this can also merge earlier results. The job fails only if a final
    total overflows 64 bits; partial sums may exceed that range, so row order does not matter.
    """
    return df.groupBy(key).agg(
        to_bigint_checked(F.sum(to_wide_decimal(value))).alias("n")
    )


def sort_by_key(df: DataFrame, key: Keys = "key") -> DataFrame:
    """Sort by `key` in ascending order. Strings sort by code point."""
    return df.orderBy(key)


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by` (ascending, nulls first)."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery usable in any expression."""
    return df.agg(aggregate).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_counts(keys: Sequence[str], **counts: DataFrame) -> DataFrame:
    """Combine count tables on `keys`, with one column per table and 0 for missing keys."""
    unioned = union_all(
        table.withColumnRenamed("n", name) for name, table in counts.items()
    )
    return unioned.groupBy(*keys).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in counts)
    )


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], axis: str, values: Column
) -> DataFrame:
    """Densify `counts` to one row per group and `axis` value in `values`, filling `n` with 0.

    `values` is an array of bounded length, such as calendar months. The result is partitioned by
    `keys`, so a window along the axis needs no further shuffle.
    """
    series = map_from_entries(collect_list(struct(axis, "n")))
    return (
        counts.groupBy(*keys)
        .agg(series.alias("series"))
        .withColumn("values", values)
        .select(*keys, "series", explode("values").alias(axis))
        .select(*keys, axis, zero_if_null(try_element_at("series", axis)).alias("n"))
    )
