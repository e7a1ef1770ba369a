"""Test spatial searches against brute force, and heuristic analyses for expected properties."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from beatledger.sources.tables import create_small_dataframe
from beatledger.spatial import queries, sweep
from beatledger.spatial.emerging import find_emerging_clusters
from beatledger.spatial.near_repeats import count_prior_incidents
from beatledger.spatial.nearest import find_nearest_sites
from tests.support import (
    assert_same_rows,
    make_incidents_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

START = datetime(2020, 1, 1)


def make_clustered_points(rng: random.Random, count: int) -> list[tuple[int, int]]:
    """Generate points in clusters of varying density, some exactly 200 or 500 metres apart."""
    centres = [(1000, 1000), (1200, 1000), (1120, 1160), (1300, 1400), (1024, 768)]
    return [
        (x + rng.randint(-spread, spread), y + rng.randint(-spread, spread))
        for (x, y), spread in rng.choices(
            list(product(centres, [0, 3, 40, 700])), k=count
        )
    ]


@pytest.mark.parametrize(
    ("crowd", "shard_rows"), [(0, 10_000), (6, 40), (10_000, 10_000)]
)
def test_prior_incident_counts_match_brute_force_for_any_partitioning(
    spark, crowd, shard_rows
):
    rng = random.Random(17)
    points = make_clustered_points(rng, 700)
    times = [START + timedelta(hours=rng.randrange(0, 500, 12)) for _ in points]
    rows = [
        {"primary_type": "t", "x_m": x, "y_m": y, "occurred_at": time}
        for (x, y), time in zip(points, times)
    ]
    expected = []
    for incident_id, (point, time) in enumerate(zip(points, times), start=1):
        prior_times = [
            other_time
            for other_point, other_time in zip(points, times)
            if math.dist(point, other_point) <= 200
            and time - timedelta(days=7) <= other_time < time
        ]
        expected.append(
            (incident_id, "t", len(prior_times), max(prior_times, default=None))
        )
    result = count_prior_incidents(
        make_incidents_df(spark, rows), crowd=crowd, shard_rows=shard_rows
    )
    assert collect_sorted_rows(result) == expected


def test_sweep_is_exact_and_comparisons_scale_linearly(monkeypatch):
    original_within_reach = sweep.within_reach
    comparisons = Counter()

    def count_comparisons(probes, sources, reach_m):
        comparisons[size] += len(probes.x) * len(sources.x)
        return original_within_reach(probes, sources, reach_m)

    monkeypatch.setattr(sweep, "within_reach", count_comparisons)
    rng = np.random.default_rng(0)
    for size in (1024, 10_000, 80_000):
        sources = sweep.Points(*rng.integers(1000, 2000, (2, size)))
        probes = sweep.Points(*rng.integers(750, 2250, (2, size)))
        weights = rng.integers(1, 4, size)
        spans = np.sort(rng.integers(size + 1, size=(2, size)), axis=0)
        counts, latest = sweep.sweep(sources, weights, probes, spans, 200)
        for probe in range(1000):
            span = np.arange(*spans[:, probe])
            neighbours = span[
                np.hypot(*np.subtract(sources.at(span), probes.at([probe]))) <= 200
            ]
            assert counts[probe] == weights[neighbours].sum()
            assert not len(neighbours) or latest[probe] == neighbours[-1]
    assert comparisons[80_000] < 8.5 * comparisons[10_000]


@pytest.mark.parametrize("reach_m", [0, 60, 500])
def test_nearest_sites_match_brute_force(spark, reach_m):
    rng = random.Random(19)
    sites = {point: rng.randrange(10**6) for point in make_clustered_points(rng, 900)}
    points = {
        *make_clustered_points(rng, 200),
        *((rng.randrange(4000), 1000) for _ in range(100)),
    }
    expected = []
    for point in points:
        distance, site = min(
            (math.dist(point, coords), site) for coords, site in sites.items()
        )
        if distance <= reach_m:
            expected.append((*point, site, distance))
    site_rows = [(*coords, site) for coords, site in sites.items()]
    result = find_nearest_sites(
        create_small_dataframe(spark, points, "x_m int, y_m int"),
        create_small_dataframe(spark, site_rows, "site_x int, site_y int, site int"),
        reach_m,
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_patrol_posts_converge_and_cost_no_more_than_district_centroids(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    geocoded_sql = "FROM incident_records WHERE x_m > 0 AND y_m > 0"
    district_filter = "district_id IN (SELECT district_id FROM districts)"
    points = np.array(
        fetch_sql_rows(f"SELECT x_m, y_m {geocoded_sql}", data_dir), float
    )
    centroids = fetch_sql_rows(
        f"SELECT avg(x_m), avg(y_m) {geocoded_sql} AND {district_filter} GROUP BY district_id",
        data_dir,
    )

    def squared_distances(positions) -> np.ndarray:
        return ((points[:, None] - np.array(positions)) ** 2).sum(axis=2)

    post_ids, xs, ys, incident_counts = zip(
        *collect_sorted_rows(queries.place_patrol_posts(spark, data_dir))
    )
    posts = list(zip(xs, ys))
    assert post_ids == tuple(range(1, len(centroids) + 1)) and posts == sorted(posts)
    assignments = squared_distances(posts).argmin(axis=1)
    cost = squared_distances(posts).min(axis=1).sum()
    assert (
        list(incident_counts) == np.bincount(assignments, minlength=len(posts)).tolist()
    )
    assert cost <= squared_distances(centroids).min(axis=1).sum()
    clusters = (points[assignments == post] for post in set(assignments))
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        > 0.99 * cost
    )


def make_baseline_incidents(rng: random.Random) -> list[dict]:
    """Generate four years with a persistent hotspot, a citywide rise and a local December peak."""

    def make_incident(x: int, y: int, day: float) -> dict:
        return {
            "primary_type": "theft",
            "x_m": x,
            "y_m": y,
            "occurred_at": START + timedelta(day),
        }

    def sample_trend_day() -> float:
        return rng.triangular(0, 1461, 1461)

    def sample_december_day() -> float:
        return sample_trend_day() // 365.25 * 365.25 + rng.uniform(340, 364)

    return [
        *(
            make_incident(*rng.choices(range(1, 9000), k=2), sample_trend_day())
            for _ in range(4000)
        ),
        *(make_incident(2200, 2200, sample_trend_day()) for _ in range(1500)),
        *(make_incident(4700, 700, sample_december_day()) for _ in range(150)),
    ]


def test_baseline_hotspots_seasonality_and_trends_are_not_emerging(spark):
    clusters = find_emerging_clusters(
        make_incidents_df(spark, make_baseline_incidents(random.Random(23)))
    )
    assert clusters.collect() == []


def test_injected_outbreak_is_detected_once_with_correct_location_and_period(spark):
    rng = random.Random(23)
    outbreak = [
        {
            "primary_type": " Theft",
            "x_m": rng.randrange(6600, 7900),
            "y_m": rng.randrange(6600, 7900),
            "occurred_at": datetime(2023, 12, rng.randrange(2, 32)),
        }
        for _ in range(50)
    ]
    invalid_rows = [
        {},
        outbreak[0] | {"x_m": 0, "y_m": 0, "occurred_at": datetime(2030, 1, 1)},
    ]
    incidents = make_incidents_df(
        spark, [*make_baseline_incidents(rng), *outbreak, *invalid_rows]
    )
    (cluster,) = find_emerging_clusters(incidents).filter("is_significant").collect()
    assert (cluster.centre_x_m, cluster.centre_y_m, cluster.side_m) == (
        7250,
        7250,
        1500,
    )
    assert (cluster.first_day, cluster.last_day) == (
        date(2023, 12, 2),
        date(2023, 12, 31),
    )
    assert cluster.observed >= 50 > cluster.expected
    assert (
        find_emerging_clusters(incidents, until=date(2023, 10, 1))
        .filter("is_significant")
        .isEmpty()
    )


def test_neighbouring_outbreaks_are_both_detected_despite_outlier_dates(spark):
    rng = random.Random(23)
    outbreaks = [
        {
            "primary_type": "theft",
            "x_m": x,
            "y_m": 7250,
            "occurred_at": datetime(2023, 12, day),
        }
        for x, size in ((7250, 200), (5250, 40))
        for day in rng.choices(range(19, 32), k=size)
    ]
    rows = [*make_baseline_incidents(rng), *outbreaks]
    clusters = collect_sorted_rows(
        find_emerging_clusters(make_incidents_df(spark, rows))
    )
    assert [row[1:4] for row in clusters] == [(5250, 7250, 500), (7250, 7250, 500)]

    outlier = outbreaks[0] | {
        "primary_type": "arson",
        "occurred_at": datetime(2042, 1, 1),
    }
    watchlist = find_emerging_clusters(
        make_incidents_df(spark, [*rows, outlier]), watch_level=0.05
    )
    assert_same_rows(collect_sorted_rows(watchlist.filter("is_significant")), clusters)
    assert watchlist.count() > len(clusters)
