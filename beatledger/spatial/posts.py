"""Place patrol posts by k-means clustering of incident locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, avg, col, expr

from beatledger.functions.geometry import has_coordinates
from beatledger.operators.aggregates import count_by
from beatledger.plans.lineage import written
from beatledger.sources.tables import create_small_dataframe

Position = tuple[float, float]

_SCHEMA = "post_no int, x_m double, y_m double, n bigint"


def place_posts(
    incidents: DataFrame, districts: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Place as many posts as there are districts with geocoded incidents, using k-means.

    Posts are numbered from west to east, and `n` counts the incidents assigned to each. They are
    initialised at the district centroids, so the result is never worse than that baseline.
    Iteration stops when moving every post to its cluster centroid would reduce the sum of squared
    distances by a fraction of at most `tolerance`. Each iteration is one aggregation over the
    distinct points and collects one row per post.
    """
    geocoded = incidents.filter(has_coordinates())
    district_centroids = geocoded.groupBy("district_id").agg(avg("x_m"), avg("y_m"))
    initial_centroids = district_centroids.join(districts, "district_id", "left_semi")
    posts = sorted((x, y) for _, x, y in initial_centroids.collect())
    points = written(count_by(geocoded, ["x_m", "y_m"]))

    cluster_sizes: dict[int, int] = {}
    while posts:
        clusters = _summarize_clusters(points, posts).collect()
        cluster_sizes = {row.post: row.n for row in clusters}
        centroids = {row.post: (row.x_m, row.y_m) for row in clusters}
        cost_reduction = sum(
            cluster_sizes[post] * _squared_distance(posts[post], centroid)
            for post, centroid in centroids.items()
        )
        if cost_reduction <= tolerance * sum(row.cost for row in clusters):
            break
        posts = sorted(
            centroids.get(post, position) for post, position in enumerate(posts)
        )

    rows = [
        (post + 1, x, y, cluster_sizes.get(post, 0))
        for post, (x, y) in enumerate(posts)
    ]
    return create_small_dataframe(incidents.sparkSession, rows, _SCHEMA)


def _summarize_clusters(points: DataFrame, posts: list[Position]) -> DataFrame:
    """Group points by nearest `post` (first on ties) and return cluster size, centroid and cost."""
    distance_exprs = (f"pow(x_m - {x!r}D, 2) + pow(y_m - {y!r}D, 2)" for x, y in posts)
    min_squared_distance = array_min("squares")
    weight = col("n").cast("double")
    return (
        points.withColumn("squares", expr(f"array({', '.join(distance_exprs)})"))
        .groupBy((array_position("squares", min_squared_distance) - 1).alias("post"))
        .agg(
            F.sum("n").alias("n"),
            F.sum(weight * min_squared_distance).alias("cost"),
            *(
                (F.sum(weight * col(axis)) / F.sum("n")).alias(axis)
                for axis in ("x_m", "y_m")
            ),
        )
    )


def _squared_distance(start: Position, end: Position) -> float:
    return (start[0] - end[0]) ** 2 + (start[1] - end[1]) ** 2
