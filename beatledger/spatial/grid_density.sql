SELECT
    year(occurred_at)::INTEGER AS year,
    x_m // 250 + east AS cell_x,
    y_m // 250 + north AS cell_y,
    count(*) FILTER (east = 0 AND north = 0) AS n,
    count(*) FILTER (east = 0 AND north = 0 AND arrest) AS arrests,
    count(*) AS neighbourhood_n
FROM (
    SELECT *, unnest([-1, 0, 1]) AS north
    FROM (SELECT occurred_at, x_m, y_m, arrest, unnest([-1, 0, 1]) AS east FROM incident_records)
)
WHERE x_m > 0 AND y_m > 0 AND occurred_at IS NOT NULL
GROUP BY ALL
