-- uses: keyed_lines
SELECT field_keys[4] AS block_key, type_key, count(*) AS approx_n
FROM keyed_lines
WHERE is_data AND block_key IS NOT NULL AND type_key IS NOT NULL
GROUP BY block_key, type_key
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
