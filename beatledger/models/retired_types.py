"""Detect renamed crime types, whether or not they appear in the rename mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, min_by, struct

from beatledger.functions.times import day_of
from beatledger.models.crime_types import fit_type_model, predict_with_model
from beatledger.operators.aggregates import count_by, global_aggregate
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed
from beatledger.quality.renames import resolve_renames


def suggest_renames(
    incidents: DataFrame, renames: DataFrame, max_p_value: float = 0.001
) -> DataFrame:
    """Match each retired type to the active type that its incidents most resemble.

    A type is retired if it has not occurred for a year and the probability of an active type having
    all its incidents that early is at most `max_p_value`. A type model fitted on the active types
    then classifies the retired type's incidents. `suggested_name` is the most frequent prediction,
    `support` is that prediction's share, and `listed_name` is the rename mapping's entry, if any.
    """
    valid_df = filter_not_null(incidents, "type_key", "occurred_at")
    retired = checkpointed(_find_retired_types(valid_df, max_p_value))
    retired_keys = broadcast_if_small(retired.select("type_key"))
    model = fit_type_model(valid_df.join(retired_keys, "type_key", "left_anti"))
    predictions = predict_with_model(
        model, valid_df.join(retired_keys, "type_key", "left_semi")
    )
    top_prediction = min_by("predicted_type", struct(-col("n"), "predicted_type"))
    return (
        count_by(predictions, ["type_key", "predicted_type"])
        .groupBy("type_key")
        .agg(
            top_prediction.alias("suggested_name"),
            (F.max("n") / F.sum("n")).alias("support"),
        )
        .join(retired, "type_key")
        .join(
            resolve_renames(renames).toDF("type_key", "listed_name"), "type_key", "left"
        )
        .select(*retired.columns, "suggested_name", "support", "listed_name")
    )


def _find_retired_types(incidents: DataFrame, max_p_value: float) -> DataFrame:
    day = day_of("occurred_at")
    type_stats = checkpointed(
        incidents.groupBy("type_key").agg(
            count("*").alias("n"),
            F.min(day).alias("first_seen"),
            F.max(day).alias("last_seen"),
        )
    )
    days_active = datediff("last_seen", "first_seen") + 1
    days_inactive = datediff(
        global_aggregate(type_stats, F.max("last_seen")), "last_seen"
    )
    p_value = F.pow(days_active / (days_active + days_inactive), col("n") - 1)
    is_retired = (days_inactive >= 365) & (p_value <= max_p_value)
    return type_stats.filter(is_retired).select("type_key", "n", "last_seen")
