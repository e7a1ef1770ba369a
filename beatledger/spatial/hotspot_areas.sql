WITH RECURSIVE dense AS (
    SELECT x_m // 250 AS x, y_m // 250 AS y, count(*) AS n
    FROM incident_records
    WHERE x_m > 0 AND y_m > 0
    GROUP BY x, y
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
),
reach AS (
    SELECT x AS cell_x, y AS cell_y, n AS own_n, x, y, n FROM dense
    UNION
    SELECT cell_x, cell_y, own_n, dense.x, dense.y, dense.n
    FROM reach JOIN dense
        ON dense.x BETWEEN reach.x - 1 AND reach.x + 1
        AND dense.y BETWEEN reach.y - 1 AND reach.y + 1
)
SELECT
    cell_x,
    cell_y,
    own_n AS n,
    min(x) AS area_x,
    first(y ORDER BY x, y) AS area_y,
    count(*) AS area_cells,
    sum(reach.n)::BIGINT AS area_n
FROM reach
GROUP BY cell_x, cell_y, own_n
