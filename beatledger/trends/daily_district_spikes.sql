WITH daily AS (
    SELECT district_id, occurred_at::DATE AS day, count(*) AS n
    FROM incident_records
    WHERE occurred_at IS NOT NULL AND district_id IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT
        daily.district_id,
        daily.day,
        daily.n,
        coalesce(sum(earlier.n), 0) AS total,
        28 * coalesce(sum(earlier.n * earlier.n), 0) - total * total AS spread,
        28 * daily.n - total AS excess
    FROM daily
    LEFT JOIN daily AS earlier
        ON earlier.district_id = daily.district_id
        AND earlier.day BETWEEN daily.day - 28 AND daily.day - 1
    GROUP BY daily.district_id, daily.day, daily.n
)
SELECT
    district_id,
    day,
    n,
    total / 28 AS baseline_mean,
    sqrt(spread) / 28 AS baseline_sd,
    n >= 3 AND excess > 0 AND excess * excess > 9 * spread AS is_spike
FROM baselines
WHERE day >= (SELECT min(day) + 28 FROM daily)
