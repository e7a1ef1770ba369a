WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, x, y) AS place
    FROM (
        SELECT year(occurred_at)::INTEGER AS year, x_m // 250 AS x, y_m // 250 AS y, count(*) AS n
        FROM incident_records
        WHERE x_m > 0 AND y_m > 0 AND occurred_at IS NOT NULL
        GROUP BY ALL
    )
),
compared AS (
    SELECT ranked.*, earlier.place AS earlier_place, unnest([10, 50, 250]) AS cells
    FROM ranked
    LEFT JOIN ranked AS earlier
        ON earlier.year = ranked.year - 1 AND earlier.x = ranked.x AND earlier.y = ranked.y
    WHERE ranked.year - 1 IN (SELECT year FROM ranked)
)
SELECT
    year,
    cells,
    sum(n)::BIGINT AS n,
    coalesce(sum(n) FILTER (earlier_place <= cells), 0)::BIGINT AS hits,
    hits / sum(n) AS hit_rate,
    sum(n) FILTER (place <= cells) / sum(n) AS best_rate
FROM compared
GROUP BY year, cells
