-- uses: keyed_lines
SELECT
    source_file,
    type_key AS key,
    count(*) AS added,
    (sum(count(*)) OVER (PARTITION BY type_key ORDER BY source_file))::BIGINT AS total
FROM keyed_lines
WHERE type_key IS NOT NULL
GROUP BY source_file, type_key
