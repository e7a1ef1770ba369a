-- uses: keyed_lines
SELECT
    dimension,
    key,
    count(*) AS n,
    count(*) FILTER (arrest_key = 'Arrested') AS arrests,
    arrests / n AS arrest_rate
FROM (
    SELECT
        unnest(['type', 'location', 'year']) AS dimension,
        unnest([type_key, location_key, year_key]) AS key,
        arrest_key
    FROM keyed_lines
    WHERE is_data AND arrest_key IS NOT NULL
)
WHERE key IS NOT NULL
GROUP BY dimension, key
