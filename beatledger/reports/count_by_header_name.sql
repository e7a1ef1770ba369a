-- uses: keyed_lines
WITH layouts AS (
    SELECT
        source_file,
        list_position([lower(trim(title, ' ')) FOR title IN fields], 'location') AS place
    FROM keyed_lines
    WHERE lower(fields[1]) = 'id'
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_id) = 1
)
SELECT field_keys[if(layouts.source_file IS NULL, 8, place)] AS key, count(*) AS n
FROM keyed_lines LEFT JOIN layouts ON keyed_lines.source_file = layouts.source_file
WHERE lower(fields[1]) <> 'id' AND key IS NOT NULL
GROUP BY key
