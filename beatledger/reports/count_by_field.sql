-- uses: keyed_lines
SELECT field_keys[4] AS key, count(*) AS n, row_number() OVER (ORDER BY key) AS position
FROM keyed_lines
WHERE key IS NOT NULL AND is_data
GROUP BY key
