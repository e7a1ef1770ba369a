"""Crime type rename resolution and counts by current name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    least,
    min_by,
    struct,
    unix_date,
)

from beatledger.functions.text import name_key
from beatledger.operators.aggregates import count_with_arrests
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed


def resolve_renames(renames: DataFrame) -> DataFrame:
    """Map each old `name` in a manually maintained rename table to its `current_type`.

    If a name has several renames, the latest is used, with ties broken by the smallest new name.
    A chain that enters a cycle resolves to the smallest name in the cycle.

    Uses pointer jumping: each iteration doubles the number of hops followed and tracks the
    smallest name visited. Once the hop count exceeds the number of renames, every path has reached
    the end of its chain or a cycle, and any path that starts in a cycle has visited all of it.
    """
    newest_first = struct(col("renamed_on").isNull(), -unix_date("renamed_on"), "new")
    paths = checkpointed(
        renames.withColumns({"name": name_key("old_name"), "new": name_key("new_name")})
        .filter(col("name") != col("new"))
        .groupBy("name")
        .agg(min_by("new", newest_first).alias("reached"))
        .withColumn("smallest", col("reached"))
    )
    for _ in range(paths.count().bit_length()):
        paths = checkpointed(
            _with_next_path(paths).select(
                "name",
                coalesce("onward.reached", "reached").alias("reached"),
                least("onward.smallest", "smallest").alias("smallest"),
            )
        )
    current_type = coalesce("onward.smallest", "reached")
    return _with_next_path(paths).select("name", current_type.alias("current_type"))


def count_current_types(incidents: DataFrame, renames: DataFrame) -> DataFrame:
    """Count incidents, arrests and distinct recorded type names per `current_type`."""
    type_counts = count_with_arrests(
        filter_not_null(incidents, "type_key"), col("type_key").alias("name")
    )
    return (
        type_counts.join(resolve_renames(renames), "name", "left")
        .groupBy(coalesce("current_type", "name").alias("current_type"))
        .agg(
            F.sum("n").alias("n"),
            F.sum("arrests").alias("arrests"),
            count("*").alias("names_merged"),
        )
    )


def _with_next_path(paths: DataFrame) -> DataFrame:
    """Add an `onward` column with the path that starts at `reached`, or null if there is none."""
    # Grouping tells the optimizer the join key is unique; otherwise it squares its size estimate.
    next_paths = paths.groupBy(col("name").alias("reached")).agg(
        first(struct("reached", "smallest")).alias("onward")
    )
    return paths.join(next_paths, "reached", "left")
