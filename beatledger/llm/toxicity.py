"""Grade document toxicity with ordinal regression on word features.

Spark draws a bounded sample of the labelled documents and selects the features associated with
toxicity. The model is fitted on the sample's counts of those features, and then scores the full
text of every document in one pass without a shuffle.

Null text is treated as empty, and therefore clean. Every row is scored regardless of its id, and
other columns are ignored. Null labels and labels with no matching document are skipped. If a
document has several labels, the highest grade is used. Unless the sample has both clean and toxic
examples, every document is scored as clean.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from beatledger.functions.numbers import uniform
from beatledger.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from beatledger.llm.shingles import hash_shingles
from beatledger.llm.steps import materialize, text_or_empty
from beatledger.llm.tasks import Batches, split_batches_by_size, map_batches
from beatledger.llm.word_features import extract_features, count_features
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.shipping import ship_package

# A feature is selected if it is at least this many times as frequent in toxic examples as in clean
# ones, and its likelihood-ratio (G-test) statistic is significant at the 0.01% level.
_MIN_LIFT = 4
_MIN_STATISTIC = 15.14

_FEATURE_COUNTS_SCHEMA = pa.schema(
    [("feature", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]
)
_EXAMPLE_SCHEMA = pa.schema(
    [
        ("grade", pa.int32()),
        ("columns", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
    ]
)
_SCORE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("expected_severity", pa.float64()),
        ("toxic_probability", pa.float64()),
        ("grade", pa.int64()),
        ("is_toxic", pa.bool_()),
    ]
)


class SeverityModel(NamedTuple):
    """The selected `features` and the ordinal `regression` on their log-scaled counts."""

    features: list[str]
    regression: OrdinalModel

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k) per text for each grade k except the highest. Grade 0 is clean."""
        counts = count_features(texts, pa.array(self.features, pa.string()))
        return self.regression.exceedance(_log_scale(counts))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_grade: int = 25_000,
    num_toxic_grades: int = 3,
    seed: int = 0,
) -> SeverityModel:
    """Fit a severity model on `labels`: `doc_id` and a small integer `grade`, where 0 is clean.

    Each grade is downsampled to about `examples_per_grade` labels, which bounds training cost and
    model size. If the labels are binary, the toxic examples are binned into `num_toxic_grades`
    quantiles by their count of positively weighted features.
    """
    examples, sampling_rates = _sample_examples(docs, labels, examples_per_grade, seed)
    num_toxic, num_clean = examples.selectExpr(
        "count_if(grade > 0)", "count_if(grade = 0)"
    ).first()
    if not num_toxic or not num_clean:
        return SeverityModel([], OrdinalModel(np.zeros(0), np.array([np.inf])))

    vocabulary = _select_features(examples, num_toxic / (num_toxic + num_clean))
    grades, counts = _collect_feature_counts(examples, vocabulary)
    sample_weights = 1 / np.array([sampling_rates[grade] for grade in grades.tolist()])
    regression = fit_ordinal(_log_scale(counts), grades, sample_weights)
    if grades.max() == 1 and num_toxic_grades > 1:
        toxic_hits = counts.times(regression.weights > 0)
        bin_edges = np.unique(
            np.quantile(toxic_hits[grades > 0], np.linspace(0, 1, num_toxic_grades + 1))
        )
        grades = grades * (1 + np.searchsorted(bin_edges[1:-1], toxic_hits))
        regression = fit_ordinal(_log_scale(counts), grades, sample_weights)
    is_active = regression.weights > 0
    # Cap P(toxic) at 0.5 for a text with no toxic features, however common toxic labels are.
    regression = OrdinalModel(
        regression.weights[is_active], np.maximum(regression.thresholds, 0)
    )
    return SeverityModel(vocabulary.filter(is_active).to_pylist(), regression)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_severity`, `toxic_probability`, median `grade` and `is_toxic`.

    A document is toxic if the probability of a grade above 0 exceeds `threshold`.
    """

    def score(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            probs = model.exceedance(batch["text"])
            scores = (
                probs.sum(1),
                probs[:, 0],
                (probs > 0.5).sum(1),
                probs[:, 0] > threshold,
            )
            yield pa.record_batch([batch["doc_id"], *scores], _SCORE_SCHEMA)

    return map_batches(
        docs.select(col("doc_id").cast("bigint"), "text"), score, _SCORE_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that `score_toxicity` would flag as toxic, preserving all columns."""

    def keep_clean(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            yield batch.filter(model.exceedance(batch["text"])[:, 0] <= threshold)

    ship_package(docs.sparkSession)
    return docs.mapInArrow(keep_clean, docs.schema)


def _log_scale(counts: SparseRows) -> SparseRows:
    return counts._replace(values=np.log1p(counts.values))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_grade: int, seed: int
) -> tuple[DataFrame, dict[int, float]]:
    """Return a stratified sample of `grade` and `text`, and the sampling rate of each grade.

    Each grade is deduplicated by minimum shingle hash, which near-duplicates usually share.
    Otherwise every word of a heavily duplicated toxic text would appear to predict toxicity.
    """
    doc_grades = labels.filter("grade >= 0").groupBy("doc_id")
    doc_grades = materialize(
        doc_grades.agg(F.max(col("grade").cast("int")).alias("grade"))
    )
    rates = {
        grade: min(1.0, examples_per_grade / count)
        for grade, count in doc_grades.groupBy("grade").count().collect()
    }
    rate = coalesce(*(when(col("grade") == key, rates[key]) for key in rates), lit(0.0))
    sampled_labels = broadcast_if_small(
        doc_grades.filter(uniform("doc_id", seed) < rate)
    )

    @arrow_udf("bigint")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            hash_shingles(text.as_py(), 3) for text in texts.cast(pa.binary())
        )
        return pa.array(
            [int(hashes[:1].sum()) >> 1 for hashes in shingle_sets], pa.int64()
        )

    ship_package(docs.sparkSession)
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("grade", min_shingle_hash("text").alias("family"))
        .agg(F.min("text").alias("text"))
    )
    return materialize(examples.drop("family")), rates


def _select_features(examples: DataFrame, toxic_fraction: float) -> pa.Array:
    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            vocabulary, counts = extract_features(batch["text"])
            is_toxic = batch["grade"].to_numpy()[counts.rows] > 0
            ids_by_class = (counts.columns[is_toxic], counts.columns[~is_toxic])
            doc_frequencies = (
                np.bincount(ids, minlength=len(vocabulary)) for ids in ids_by_class
            )
            yield pa.record_batch(
                [vocabulary, *doc_frequencies], _FEATURE_COUNTS_SCHEMA
            )

    def g_test_term(observed: Column, fraction: float) -> Column:
        return observed * log(greatest(observed, lit(1)) / ((toxic + clean) * fraction))

    toxic, clean = col("toxic"), col("clean")
    statistic = 2 * (
        g_test_term(toxic, toxic_fraction) + g_test_term(clean, 1 - toxic_fraction)
    )
    selected_df = (
        map_batches(examples, count_doc_frequencies, _FEATURE_COUNTS_SCHEMA)
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic / toxic_fraction >= _MIN_LIFT * clean / (1 - toxic_fraction))
        .filter(statistic >= _MIN_STATISTIC)
    )
    return selected_df.select("feature").toArrow()["feature"].combine_chunks().sort()


def _collect_feature_counts(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, SparseRows]:
    """Collect the sample's grades and feature counts in an order independent of partitioning."""

    def vectorize(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            counts = count_features(batch["text"], vocabulary)
            offsets = np.searchsorted(counts.rows, np.arange(len(batch) + 1))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, array) for array in counts[1:3]
            )
            yield pa.record_batch([batch["grade"], *list_arrays], _EXAMPLE_SCHEMA)

    table = map_batches(examples, vectorize, _EXAMPLE_SCHEMA).withColumn(
        "lot", xxhash64(*_EXAMPLE_SCHEMA.names)
    )
    table = table.toArrow().sort_by("lot")
    columns, values = (table[name].combine_chunks() for name in ("columns", "counts"))
    coo_arrays = (pc.list_parent_indices(columns), columns.flatten(), values.flatten())
    counts = SparseRows(
        *(array.to_numpy() for array in coo_arrays), (len(table), len(vocabulary))
    )
    return table["grade"].to_numpy(), counts
