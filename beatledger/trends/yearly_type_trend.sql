-- uses: keyed_lines
WITH counts AS (
    SELECT type_key, try_cast(year_key AS INTEGER) AS year, count(*) AS n
    FROM keyed_lines
    WHERE type_key IS NOT NULL AND regexp_full_match(year_key, '[0-9]{4}')
    GROUP BY ALL
),
grid AS (
    SELECT type_key, year, coalesce(n, 0) AS n
    FROM (
        SELECT DISTINCT type_key, unnest((SELECT list(DISTINCT year) FROM counts)) AS year
        FROM counts
    )
    LEFT JOIN counts USING (type_key, year)
)
SELECT
    grid.type_key,
    grid.year,
    grid.n,
    grid.n / sum(grid.n) OVER (PARTITION BY grid.year) AS share,
    earlier.n AS previous_n,
    (grid.n - earlier.n) / nullif(earlier.n, 0) AS growth
FROM grid
LEFT JOIN grid AS earlier ON earlier.type_key = grid.type_key AND earlier.year = grid.year - 1
