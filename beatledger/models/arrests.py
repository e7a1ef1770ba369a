"""Predict arrest probability with logistic regression on features available at filing time."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, hour

from beatledger.functions.numbers import zero_if_null
from beatledger.functions.text import name_key
from beatledger.functions.times import year_start_timestamp
from beatledger.operators.aggregates import (
    count_by,
    count_with_arrests,
    global_aggregate,
    union_all,
)
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed
from beatledger.sources.files import require_not_exists
from beatledger.sources.tables import create_small_dataframe, write_table

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 1 << 14

_FEATURE_COLUMNS = [
    "type_key",
    "location_key",
    "channel_key",
    "domestic",
    "district_id",
    "part_of_day",
]

# L2 regularization strength. Shrinks coefficients towards zero to avoid overfitting rare values.
_PRIOR_PRECISION = 2.0

# Spark requires an iteration limit, so set it high enough for the solver to run to convergence.
_NO_LIMIT = (1 << 31) - 1


def fit_arrest_model(
    incidents: DataFrame, hash_slots: int = NUM_HASH_FEATURES
) -> PipelineModel:
    """Fit the model on incidents with a non-null `arrest`.

    Incidents with the same features and label are aggregated into one weighted row, so the table
    the solver iterates over barely grows with the input. Feature values are hashed into
    `hash_slots` buckets, which fixes the model size regardless of free-text location cardinality.
    """
    label = col("arrest").cast("double").alias("label")
    label_counts = count_by(
        _with_features(filter_not_null(incidents, "arrest")), [*_FEATURE_COLUMNS, label]
    )
    # Laplace smoothing: one pseudo-count per class keeps the fit well defined on any input.
    prior = create_small_dataframe(
        incidents.sparkSession, [(0.0, 1), (1.0, 1)], "label double, n bigint"
    )
    examples = checkpointed(union_all([label_counts, prior]))
    (total_weight,) = examples.agg(F.sum("n")).first()
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=hash_slots,
    )
    regression = LogisticRegression(
        weightCol="n",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=_NO_LIMIT,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def train_arrest_model(
    incidents: DataFrame, model_path: str, hash_slots: int = NUM_HASH_FEATURES
) -> None:
    """Fit the arrest model with `hash_slots` hashed features and save it to a new directory."""
    fit_arrest_model(incidents, hash_slots).save(model_path)


def score_arrests(incidents: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's arrest `probability`. Null and unseen feature values are neutral."""
    scored = PipelineModel.load(model_path).transform(_with_features(incidents))
    return scored.select(
        *incidents.columns, vector_to_array("probability")[1].alias("probability")
    )


def compare_with_type_rates(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of a per-type rate baseline."""
    type_key = name_key("primary_type").alias("type_key")
    train_counts = checkpointed(
        count_with_arrests(filter_not_null(training, "arrest"), type_key)
    )
    rates = train_counts.select("type_key", (col("arrests") / col("n")).alias("rate"))
    rate = coalesce(
        "rate", global_aggregate(train_counts, F.sum("arrests") / F.sum("n"))
    )
    error = col("probability") - col("arrest").cast("double")
    n, arrests = col("n"), col("arrests")
    return (
        filter_not_null(scored, "arrest")
        .groupBy(type_key)
        .agg(
            count("*").alias("n"),
            count_if("arrest").alias("arrests"),
            F.sum(error * error).alias("model"),
        )
        .join(rates, "type_key", "left")
        .withColumn("baseline", arrests * (1 - rate) ** 2 + (n - arrests) * rate**2)
        .agg(
            zero_if_null(F.sum(n)).alias("incidents"),
            (F.sum("model") / F.sum(n)).alias("model_error"),
            (F.sum("baseline") / F.sum(n)).alias("baseline_error"),
        )
    )


def backtest(incidents: DataFrame, first_scored_year: int, output: str) -> DataFrame:
    """Train the arrest model on the years before `first_scored_year` and score the remaining years.

    Writes `model`, `scores` and `errors` (model and baseline) to the new directory `output`.
    Logs the errors and returns the scores.
    """
    require_not_exists(incidents.sparkSession, output)
    is_before_cutoff = col("occurred_at") < year_start_timestamp(first_scored_year)
    train_arrest_model(incidents.filter(is_before_cutoff), f"{output}/model")
    scored = score_arrests(incidents.filter(~is_before_cutoff), f"{output}/model")
    scores = write_table(
        scored.select("incident_id", "primary_type", "arrest", "probability"),
        f"{output}/scores",
    )
    errors = compare_with_type_rates(scores, incidents.filter(is_before_cutoff))
    log.info(
        "arrest model: %s", write_table(errors, f"{output}/errors").first().asDict()
    )
    return scores.drop("primary_type")


def _with_features(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {
            "type_key": name_key("primary_type"),
            "location_key": name_key("location_type"),
            "channel_key": name_key("report_channel"),
            "part_of_day": floor(hour("occurred_at") / 4),
        }
    )
