"""Tests for model quality on held-out incidents and for data leakage from the holdout set."""

from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from beatledger.models import arrests, beat_groups, crime_types, forecast, queries
from beatledger.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    make_incidents_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def get_normalized_type(record: dict) -> str | None:
    return (record["primary_type"] or "").strip(" ").lower() or None


def get_year(record: dict) -> float:
    """Return the incident year, or NaN if it is missing so that ordering comparisons are false."""
    return record["occurred_at"].year if record["occurred_at"] else float("nan")


def read_incident_records(data_dir: str) -> list[dict]:
    return run_sql(
        "SELECT * FROM incident_records ORDER BY incident_id", data_dir
    ).to_pylist()


@pytest.fixture(scope="module")
def records(medium_dir) -> list[dict]:
    return read_incident_records(medium_dir)


def test_arrest_model_beats_type_rate_baseline_without_label_leakage(
    spark, medium_dir, records, tmp_path
):
    scores = collect_sorted_rows(queries.predict_arrest(spark, medium_dir))
    holdout = [record for record in records if get_year(record) >= 2023]
    assert [row[:2] for row in scores] == [
        (row["incident_id"], row["arrest"]) for row in holdout
    ]

    labels_by_type = defaultdict(list)
    for record in records:
        if get_year(record) < 2023 and record["arrest"] is not None:
            labels_by_type[get_normalized_type(record)].append(record["arrest"])
    overall_rate = fmean(sum(labels_by_type.values(), []))
    type_rates = {
        name: fmean(labels) for name, labels in labels_by_type.items() if name
    }
    squared_errors = [
        (
            (probability - arrest) ** 2,
            (type_rates.get(get_normalized_type(record), overall_rate) - arrest) ** 2,
        )
        for (_, arrest, probability), record in zip(scores, holdout)
        if arrest is not None
    ]
    model_error, baseline_error = np.mean(squared_errors, axis=0)
    assert model_error < 0.95 * baseline_error

    flipped_records = [
        row | {"arrest": not row["arrest"]} if get_year(row) >= 2023 else row
        for row in records
    ]
    rescored_df = queries.predict_arrest(
        spark, write_tables(tmp_path, incident_records=flipped_records)
    )
    assert [row[2] for row in collect_sorted_rows(rescored_df)] == pytest.approx(
        [row[2] for row in scores], abs=1e-9
    )


def test_arrest_model_solver_converges(spark, records):
    summary = (
        arrests.fit_arrest_model(make_incidents_df(spark, records)).stages[-1].summary
    )
    assert summary.totalIterations > 20
    assert summary.objectiveHistory[-5] - summary.objectiveHistory[-1] < 1e-7


def test_error_report_compares_with_type_rates(spark):
    training = [("a", True), ("a", True), ("b", False), ("", False), ("b", None)]
    scored = [(" A", True, 0.5), ("new", False, 0.0), ("a", None, 0.9)]
    report_df = arrests.compare_with_type_rates(
        create_small_dataframe(
            spark, scored, "primary_type string, arrest boolean, probability double"
        ),
        create_small_dataframe(spark, training, "primary_type string, arrest boolean"),
    )
    assert collect_sorted_rows(report_df) == [(2, 0.125, 0.125)]


def test_type_model_is_accurate_and_case_insensitive_without_label_leakage(
    spark, medium_dir, records, tmp_path
):
    predictions = collect_sorted_rows(
        queries.predict_type_from_description(spark, medium_dir)
    )
    holdout = [
        row
        for row in records
        if not (get_year(row) < 2023 and get_normalized_type(row))
    ]
    expected = [(row["incident_id"], get_normalized_type(row)) for row in holdout]
    assert [row[:2] for row in predictions] == expected
    assert (
        fmean(actual == predicted for _, actual, predicted in predictions if actual)
        >= 0.8
    )

    altered_records = [
        row
        | {"description": row["description"] and row["description"].upper()}
        | ({} if get_year(row) < 2023 else {"primary_type": "other"})
        for row in records
    ]
    altered_dir = write_tables(tmp_path, incident_records=altered_records)
    rescored_df = queries.predict_type_from_description(spark, altered_dir)
    assert [row[2] for row in collect_sorted_rows(rescored_df)] == [
        row[2] for row in predictions
    ]


def predict_crime_types(
    spark, training: list[tuple[str, str]], texts: list[str]
) -> list[str]:
    rows = ({"primary_type": name, "description": text} for name, text in training)
    model = crime_types.fit_type_model(make_incidents_df(spark, rows))
    test_df = make_incidents_df(spark, ({"description": text} for text in texts))
    return [
        row[-1]
        for row in collect_sorted_rows(crime_types.predict_with_model(model, test_df))
    ]


@pytest.mark.usefixtures("as_if_large")
def test_type_model_supports_high_cardinality_labels(spark):
    training = [(f"type {n}", f"the usual mark{n}") for n in range(800)]
    predicted = predict_crime_types(spark, training * 6, [text for _, text in training])
    assert predicted == [name for name, _ in training]


def test_scoring_partition_size_stays_bounded_as_input_grows(spark):
    num_types = 200
    training = (
        {"primary_type": f"t{n}", "description": f"usual mark{n}"}
        for n in range(num_types)
    )
    model = crime_types.fit_type_model(make_incidents_df(spark, training))
    for num_rows in (5_000, 25_000):
        test_df = spark.range(num_rows).selectExpr(
            "id AS incident_id",
            f"concat('usual mark', id % {num_types}) AS description",
            "string(NULL) AS location_type",
        )
        is_correct = expr(f"predicted_type = concat('t', incident_id % {num_types})")
        result_df = crime_types.predict_with_model(model, test_df).select(
            spark_partition_id(), is_correct
        )
        partition_ids, correct_flags = zip(*result_df.collect())
        assert correct_flags == (True,) * num_rows
        assert max(Counter(partition_ids).values()) * num_types < 500_000


def test_type_model_uses_rare_tokens_in_large_vocabulary(spark):
    common_text = " ".join(f"w{n}" for n in range(20_000))
    training = [("common", common_text)] * 3 + [("rare", "needle")]
    assert predict_crime_types(spark, training, ["a needle", "unheard of"]) == [
        "rare",
        "common",
    ]


def test_type_model_deduplicates_tokens_case_insensitively(spark):
    def fit_and_predict(repeated_tokens: str) -> list[str]:
        training = [
            ("a", f"{repeated_tokens} x"),
            ("b", "car"),
            ("b", "car y"),
            ("a", "z"),
        ]
        return predict_crime_types(spark, training, ["car", "CAR Car"])

    assert (
        fit_and_predict("Car car CAR cAr caR")
        == fit_and_predict("car car car car car")
        == ["b", "b"]
    )


def test_models_score_all_edge_case_rows(spark, awkward_dir):
    records = read_incident_records(awkward_dir)
    scores = collect_sorted_rows(queries.predict_arrest(spark, awkward_dir))
    assert len(scores) == sum(get_year(record) >= 2023 for record in records)
    assert all(0 <= probability <= 1 for _, _, probability in scores)
    training_types = {
        get_normalized_type(record) for record in records if get_year(record) < 2023
    } - {None}
    predictions = collect_sorted_rows(
        queries.predict_type_from_description(spark, awkward_dir)
    )
    assert (
        predictions and {predicted for _, _, predicted in predictions} <= training_types
    )


@pytest.mark.parametrize(
    ("training", "expected_type"),
    [
        ([], None),
        (
            [
                {
                    "occurred_at": datetime(2020, 1, 1),
                    "primary_type": "T",
                    "arrest": True,
                }
            ],
            "t",
        ),
    ],
)
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, training, expected_type
):
    rows = [{"incident_id": 0, **row} for row in training]
    rows.append({"incident_id": 1, "occurred_at": datetime(2023, 1, 1)})
    data_dir = write_tables(tmp_path, incident_records=rows)
    ((_, _, probability),) = collect_sorted_rows(
        queries.predict_arrest(spark, data_dir)
    )
    assert 0.5 <= probability < 1
    predictions_df = queries.predict_type_from_description(spark, data_dir)
    assert collect_sorted_rows(predictions_df) == [(1, None, expected_type)]


def test_suggested_renames_match_held_out_mapping(spark, medium_dir):
    suggestions = queries.suggest_type_renames(spark, medium_dir).collect()
    assert len(suggestions) >= 5
    assert fmean(row.suggested_name == row.listed_name for row in suggestions) >= 0.9


def test_detects_unlisted_rename_and_ignores_rare_type(spark, tmp_path):
    histories = {
        "Bike Loss ": ("cycle lock cut", range(2010, 2015)),
        "cycle taking": ("Cycle lock cut", range(2015, 2021)),
        "arson": ("bin set alight", range(2010, 2021)),
        None: (None, range(2010, 2012)),
    }
    rows = [
        {
            "primary_type": name,
            "description": text,
            "occurred_at": datetime(year, month, 1),
        }
        for name, (text, years) in histories.items()
        for year in years
        for month in (3, 6, 9, 12)
    ]
    rows += [
        {"primary_type": "rare", "occurred_at": datetime(year, 1, 1)}
        for year in (2011, 2013)
    ]
    rows_with_ids = [{"incident_id": index, **row} for index, row in enumerate(rows)]
    result_df = queries.suggest_type_renames(
        spark, write_tables(tmp_path, incident_records=rows_with_ids)
    )
    assert collect_sorted_rows(result_df) == [
        ("bike loss", 20, date(2014, 12, 1), "cycle taking", 1.0, None)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    counts = Counter(
        (get_normalized_type(row), row["occurred_at"].year, row["occurred_at"].month)
        for row in read_incident_records(data_dir)
        if get_normalized_type(row) and row["occurred_at"]
    )
    training_types = sorted({name for name, year, _ in counts if year < 2024})
    rows = collect_sorted_rows(queries.forecast_monthly_type_counts(spark, data_dir))
    assert [
        (name, month.month, actual, baseline)
        for name, month, actual, baseline, _ in rows
    ] == [
        (name, month, counts[name, 2024, month], counts[name, 2023, month])
        for name in training_types
        for month in range(1, 13)
    ]
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_does_not_leak_target_year_data(spark, awkward_dir):
    records = read_incident_records(awkward_dir)
    forecasts = [
        collect_sorted_rows(
            forecast.forecast_year(make_incidents_df(spark, rows), 2024).drop("actual")
        )
        for rows in (records, [record for record in records if get_year(record) < 2024])
    ]
    assert all(np.isfinite(row[-1]) for row in forecasts[0])
    assert_same_rows(*forecasts)


def test_beat_clusters_have_low_variance_and_correct_centroids(
    spark, records, tmp_path
):
    counts = defaultdict(Counter)
    for record in records:
        if record["beat_id"] is not None and get_normalized_type(record):
            counts[record["beat_id"]][get_normalized_type(record)] += 1
    types = sorted(set().union(*counts.values()))
    beats_df = beat_groups.group_beats(
        make_incidents_df(spark, records), str(tmp_path / "mixes")
    )

    groups = defaultdict(dict)
    for (beat, n, top_type, group), expected_beat in zip(
        collect_sorted_rows(beats_df), sorted(counts), strict=True
    ):
        assert (beat, n) == (expected_beat, counts[beat].total())
        assert top_type == min(types, key=lambda name: -counts[expected_beat][name])
        assert (group is None) == (n < 10)
        if group is not None:
            groups[group][beat] = [counts[beat][name] / n for name in types]
    assert len(groups) == 5 and all(
        group == min(members) for group, members in groups.items()
    )

    features_by_group = {
        group: np.array(list(members.values())) for group, members in groups.items()
    }
    all_features = np.vstack(list(features_by_group.values()))
    within_cluster_sse = sum(
        features.var(axis=0).sum() * len(features)
        for features in features_by_group.values()
    )
    assert within_cluster_sse <= 0.7 * all_features.var(axis=0).sum() * len(
        all_features
    )
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "mixes"))),
        [
            (group, name, share)
            for group, features in features_by_group.items()
            for name, share in zip(types, features.mean(axis=0))
            if share
        ],
    )


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_type_distributions(
    spark, tmp_path, different
):
    rows = [
        {"beat_id": beat, "primary_type": "a" if index <= beat % different else "b"}
        for beat in range(30)
        for index in range(10)
    ]
    beats_df = beat_groups.group_beats(
        make_incidents_df(spark, rows), str(tmp_path / "mixes")
    )
    assert beats_df.select("group_id").distinct().count() == min(different, 5)


def test_clustering_separates_beats_differing_only_in_rarest_type(spark, tmp_path):
    rows = [
        {"beat_id": beat, "primary_type": name}
        for beat in range(6)
        for name in (*map(str, range(512)), f"only in {beat}")
    ]
    beats_df = beat_groups.group_beats(
        make_incidents_df(spark, rows), str(tmp_path / "mixes")
    )
    assert beats_df.select("group_id").distinct().count() == 5


def test_fill_empty_cluster_splits_cluster_with_distinct_points(spark):
    rows = [(1, [0.1], 0), (2, [0.2], 0), (3, [0.2], 0), (4, [0.9], 1)]
    clustered_df = create_small_dataframe(
        spark, rows, "beat_id bigint, mix array<double>, cluster int"
    )
    result_df = beat_groups.fill_empty_cluster(clustered_df, new_cluster=7)
    assert [row[2] for row in collect_sorted_rows(result_df)] == [0, 7, 7, 1]
