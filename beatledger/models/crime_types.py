"""Predict crime type from an incident's description and location with bag-of-words naive Bayes.

The model is stored as two tables and scored with a join, so the number of types and words is
unbounded. Each word's document frequency within a type is smoothed with its overall frequency.
A word then has the same penalty for every type it never occurs in, so those pairs need no row.
"""

import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from beatledger.functions.text import name_key
from beatledger.functions.times import year_start_timestamp
from beatledger.operators.aggregates import count_by, global_aggregate
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join
from beatledger.sources.files import require_complete, require_not_exists
from beatledger.sources.tables import write_table

log = logging.getLogger(__name__)

# Jelinek-Mercer smoothing: the weight of a word's overall frequency in its per-type estimate.
_SMOOTHING_WEIGHT = 0.6

# Added to every incident, but joins only to the most frequent type. That type outscores any other
# that shares no real word with an incident, so those others do not need to be scored.
_BIAS_TOKEN = "@any"

# Target number of scores (one per incident and candidate type) that a task holds while aggregating.
_SCORES_PER_TASK = 400_000


class TypeModel(NamedTuple):
    """Naive Bayes parameters: a log `prior` per `type_key` and a `weight` per (`word`, `type_key`)."""

    priors: DataFrame
    weights: DataFrame


def fit_type_model(incidents: DataFrame) -> TypeModel:
    """Fit the model on all incidents that have a type, in a single pass over their text."""
    words = filter_not_null(incidents, "type_key").withColumn(
        "word", explode(_extract_words())
    )
    counts = checkpointed(count_by(words, ["type_key", "word"]))
    type_counts = counts.filter(col("word") == _BIAS_TOKEN).selectExpr(
        "type_key", "n AS of_type"
    )
    priors = type_counts.select("type_key", F.log("of_type").alias("prior"))
    top_type = priors.orderBy(desc("prior"), "type_key").limit(1)

    counts = counts.filter(col("word") != _BIAS_TOKEN)
    word_counts = counts.groupBy("word").agg(F.sum("n").alias("of_word"))
    lift = expr("n / of_type") / (
        col("of_word") / global_aggregate(type_counts, F.sum("of_type"))
    )
    weights = lookup_join(
        counts.join(word_counts, "word"), type_counts, ["type_key"]
    ).select(
        "word",
        "type_key",
        log1p(lift * (1 - _SMOOTHING_WEIGHT) / _SMOOTHING_WEIGHT).alias("weight"),
    )
    return TypeModel(
        priors, weights.union(top_type.select(lit(_BIAS_TOKEN), "type_key", lit(0.0)))
    )


def predict_with_model(model: TypeModel, incidents: DataFrame) -> DataFrame:
    """Add the `predicted_type` for each `incident_id`, which is null only if the model is empty.

    Out-of-vocabulary words are ignored, and ties are broken by the lowest `type_key`.
    """
    weights = checkpointed(lookup_join(model.weights, model.priors, ["type_key"]))
    num_partitions = _estimate_scoring_partitions(incidents, weights)
    # With a broadcast model this is the only shuffle; an incident's scores stay in one partition.
    incidents = incidents.repartition(num_partitions, "incident_id")
    words = incidents.select("incident_id", explode(_extract_words()).alias("word"))
    # Sum in fixed point so the result does not depend on row order.
    penalty = -(F.max(_to_fixed_point("prior")) + F.sum(_to_fixed_point("weight")))
    predicted = (
        lookup_join(words, weights, ["word"])
        .repartition(num_partitions, "incident_id")
        .groupBy("incident_id", "type_key")
        .agg(penalty.alias("penalty"))
        .groupBy("incident_id")
        .agg(F.min(struct("penalty", "type_key"))["type_key"].alias("predicted_type"))
    )
    return incidents.join(predicted, "incident_id", "left")


def train_type_model(incidents: DataFrame, model_path: str) -> None:
    """Fit the type model and save its tables to a new directory."""
    require_not_exists(incidents.sparkSession, model_path)
    for name, table in fit_type_model(incidents)._asdict().items():
        write_table(table, f"{model_path}/{name}")


def load_type_model(spark: SparkSession, model_path: str) -> TypeModel:
    """Load a model saved by `train_type_model`."""
    paths = [f"{model_path}/{name}" for name in TypeModel._fields]
    for path in paths:
        require_complete(spark, path)
    return TypeModel(*map(spark.read.parquet, paths))


def predict_types(incidents: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_type` using a saved type model."""
    return predict_with_model(
        load_type_model(incidents.sparkSession, model_path), incidents
    )


def backtest(incidents: DataFrame, first_scored_year: int, output: str) -> DataFrame:
    """Train the type model on the years before `first_scored_year` and score all other rows.

    Scored rows include undated incidents and earlier ones without a type. Writes `model`,
    `predictions` and `agreement` (per recorded type) to the new directory `output`, and returns
    the predictions.
    """
    require_not_exists(incidents.sparkSession, output)
    with_labels = incidents.withColumn("recorded_type", name_key("primary_type"))
    is_before_cutoff = col("occurred_at") < year_start_timestamp(first_scored_year)
    train_type_model(incidents.filter(is_before_cutoff), f"{output}/model")
    holdout = with_labels.filter(
        ~is_before_cutoff.eqNullSafe(True) | col("recorded_type").isNull()
    )
    predicted = predict_types(holdout, f"{output}/model")
    predictions = write_table(
        predicted.select("incident_id", "recorded_type", "predicted_type"),
        f"{output}/predictions",
    )
    agreement = write_table(_agreement_by_type(predictions), f"{output}/agreement")
    for row in agreement.toLocalIterator():
        log.info("%s: %d incidents, agreement %.3f", *row)
    return predictions


def _estimate_scoring_partitions(incidents: DataFrame, weights: DataFrame) -> int:
    """Estimate the partition count that limits each task to about `_SCORES_PER_TASK` scores.

    Spark would size partitions by input bytes, which ignores the join fan-out. The number of
    scores per incident is bounded by both the number of types and the weight rows its words match.
    """
    word_counts = count_by(
        incidents.select(explode(_extract_words()).alias("word")), "word"
    )
    max_pairs = F.max("n") * global_aggregate(weights, count_distinct("type_key"))
    (num_scores,) = (
        word_counts.join(weights, "word").agg(least(max_pairs, F.sum("n"))).first()
    )
    parallelism = incidents.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((num_scores or 0) / _SCORES_PER_TASK), parallelism)


def _agreement_by_type(predictions: DataFrame) -> DataFrame:
    is_match = col("predicted_type").eqNullSafe(col("recorded_type")).cast("double")
    return (
        filter_not_null(predictions, "recorded_type")
        .groupBy("recorded_type")
        .agg(count("*").alias("n"), avg(is_match).alias("agreement"))
    )


def _extract_words() -> Column:
    """Return the distinct words of the full description, one location token and `_BIAS_TOKEN`."""
    text = lower(coalesce("description", lit("")))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    location_token = concat_ws(":", lit("@location"), name_key("location_type"))
    return concat(words, array(location_token, lit(_BIAS_TOKEN)))


def _to_fixed_point(column: str) -> Column:
    return (col(column) * 1e6).cast("bigint")
