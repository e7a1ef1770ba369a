-- uses: keyed_lines
SELECT field_keys[12] AS key, count(*) AS n
FROM keyed_lines
WHERE key IS NOT NULL AND arrest_key = 'Arrested'
GROUP BY key
