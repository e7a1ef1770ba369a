-- uses: keyed_lines
SELECT
    coalesce(t, 'ALL') AS type_key,
    coalesce(l, 'ALL') AS location_key,
    coalesce(y, 'ALL') AS year_key,
    coalesce(a, 'ALL') AS arrest_key,
    count(*) AS n
FROM (
    SELECT
        coalesce(type_key, 'NONE') AS t,
        coalesce(location_key, 'NONE') AS l,
        coalesce(year_key, 'NONE') AS y,
        coalesce(arrest_key, 'NONE') AS a
    FROM keyed_lines
    WHERE is_data
)
GROUP BY CUBE (t, l, y, a)
HAVING n > 0
