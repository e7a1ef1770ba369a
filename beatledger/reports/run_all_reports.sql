-- uses: keyed_lines
SELECT report, key, count(*) AS n
FROM (
    SELECT
        unnest(['type', 'location', 'year', 'arrest']) AS report,
        unnest([type_key, location_key, year_key, arrest_key]) AS key
    FROM keyed_lines
)
WHERE key IS NOT NULL
GROUP BY report, key
