"""Test ordinal regression against known parameters, and the classifier on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from beatledger.llm import queries
from beatledger.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from beatledger.llm.tables import read_corpus_table
from beatledger.llm.toxicity import drop_toxic, fit_severity, score_toxicity
from beatledger.llm.word_features import extract_features
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import query_corpus, documents, random_text

LABEL_SCHEMA = "doc_id bigint, grade int"

# Synthetic insults used only for testing, ordered from mild to severe.
INSULTS_BY_GRADE = {1: "zibbug", 2: "grokpuff", 3: "whexjaw"}


@pytest.fixture(scope="module")
def graded_model(spark):
    rng = random.Random(7)
    grades = rng.choices(range(4), [6, 1, 1, 1], k=900)
    texts = [
        f"{random_text(rng, 30)} {INSULTS_BY_GRADE.get(grade, '')} {random_text(rng, 9)}"
        for grade in grades
    ]
    edge_case_labels = [
        (None, 3),
        (0, None),
        (5000, 2),
        *((doc_id, 0) for doc_id in range(50)),
    ]
    labels_df = create_small_dataframe(
        spark, [*enumerate(grades), *edge_case_labels], LABEL_SCHEMA
    )
    return fit_severity(
        documents(spark, enumerate(texts)), labels_df, examples_per_grade=300
    )


def test_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    rows, columns = np.nonzero(rng.random((30_000, 4)) < 0.3)
    features = SparseRows(rows, columns, np.ones(len(rows)), (30_000, 4))
    true_model = OrdinalModel(np.array([0.0, 1.0, 2.0, 3.0]), np.array([0.5, 2.0, 4.5]))
    grades = (rng.random((30_000, 1)) < true_model.exceedance(features)).sum(axis=1)
    fitted_model = fit_ordinal(features, grades, np.ones(len(grades)))
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.1)
    assert fitted_model.thresholds == pytest.approx(true_model.thresholds, abs=0.1)


def test_features_are_lowercase_words_and_prefixes():
    vocabulary, counts = extract_features(pa.array(["Été, été!", None, "", "a-word"]))
    actual = {
        (row, vocabulary[column].as_py(), n) for row, column, n in zip(*counts[:3])
    }
    assert actual == {
        *((0, feature, 2) for feature in ("été.", "été")),
        *((3, feature, 1) for feature in ("a.", "word.", "wor", "word")),
    }


def test_predicted_severity_matches_label_grades(spark, graded_model):
    texts = [
        "harmless words",
        *(f"you {insult.upper()}s!" for insult in INSULTS_BY_GRADE.values()),
    ]
    scores = sorted(
        score_toxicity(documents(spark, enumerate(texts)), graded_model).collect()
    )
    assert [row.grade for row in scores] == [0, 1, 2, 3]
    assert [row.expected_severity for row in scores] == pytest.approx(
        [0, 1, 2, 3], abs=0.45
    )


def test_long_texts_are_not_truncated_and_edge_case_rows_are_not_flagged(
    spark, graded_model
):
    long_text = random_text(random.Random(1), 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "fine"),
        (4, "same"),
        (4, "same"),
        (5, long_text),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (6, f"{long_text} {INSULTS_BY_GRADE[2]}"),
            (4, INSULTS_BY_GRADE[3]),
        ],
    )
    assert (
        drop_toxic(docs_df, graded_model).collect()
        == documents(spark, clean_rows).collect()
    )
    flags = [row.is_toxic for row in score_toxicity(docs_df, graded_model).collect()]
    assert flags == [False] * len(clean_rows) + [True] * 2


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0), (2, 1)]])
def test_no_documents_are_dropped_with_insufficient_training_data(spark, labels):
    docs_df = documents(spark, enumerate(["one text", "another text", "a third"]))
    model = fit_severity(docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(docs_df, model).count() == 3


def test_recall_and_false_positive_rate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity(docs_df, labels_df.filter("doc_id % 5 != 0"))
    assert len(model.regression.thresholds) == 3
    held_out_df = labels_df.filter("doc_id % 5 = 0").toDF("doc_id", "label")
    rows = score_toxicity(docs_df, model).join(held_out_df, "doc_id").collect()
    assert np.mean([row.is_toxic for row in rows if row.label]) > 0.85
    assert np.mean([row.is_toxic for row in rows if not row.label]) < 0.01


def test_query_scores_every_document_and_flags_insults(spark, medium_dir):
    texts = dict(query_corpus("SELECT doc_id, text FROM documents", medium_dir))
    rows = queries.toxicity(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(0 <= row.toxic_probability <= row.expected_severity <= 3 for row in rows)
    assert np.mean([row.is_toxic for row in rows if "idiot" in texts[row.doc_id]]) > 0.9
