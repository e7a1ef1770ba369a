-- The data lines per pair of type and location, with the totals of both.
-- uses: keyed_lines
SELECT
    type_key,
    location_key,
    count(*) AS n,
    sum(count(*)) OVER (PARTITION BY type_key) AS type_n,
    sum(count(*)) OVER (PARTITION BY location_key) AS location_n
FROM keyed_lines
WHERE is_data AND type_key IS NOT NULL AND location_key IS NOT NULL
GROUP BY type_key, location_key
