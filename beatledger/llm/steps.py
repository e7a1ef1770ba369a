"""DataFrame transformations shared by corpus operators. None of them runs Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from beatledger.functions.numbers import zero_if_null
from beatledger.operators.ordered import SLICE_COLUMN, slice_table
from beatledger.plans.lineage import written
from beatledger.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def null_safe_key(column: str) -> Column:
    """Encode `column` as a non-null string join key, with null values sorting last."""
    return coalesce(concat(lit("0"), col(column).cast("string")), lit("1"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a table in the shared folder and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return written(df)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null `key`, plus each distinct row with a null key.

    Among rows with the same key, keep the one whose JSON representation sorts last. If there are
    no duplicates, only the `key` column is shuffled.
    """
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    keyed_df = df.select(col(key).alias("id"), struct("*").alias("row"))
    row_json = to_json("row")
    deduplicated_df = keyed_df.groupBy("id", when(isnull("id"), row_json)).agg(
        max_by("row", row_json).alias("row")
    )
    return deduplicated_df.select("row.*")


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a column for each named expression, holding its sum over all preceding rows.

    The table is range-partitioned on `order_by`. Only the per-range totals go to a single task.
    """
    sliced_df = slice_table(df, order_by)
    preceding_slices = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .withColumns(
            {name: zero_if_null(F.sum(name).over(preceding_slices)) for name in exprs}
        )
    )
    preceding_rows = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: col(name) + zero_if_null(F.sum(expr).over(preceding_rows))
        for name, expr in exprs.items()
    }
    return (
        sliced_df.join(broadcast(offsets_df), SLICE_COLUMN)
        .withColumns(sums)
        .drop(SLICE_COLUMN)
    )
