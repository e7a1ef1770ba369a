-- uses: sum_by_key
SELECT key || chr(9) || n AS line FROM sum_by_key
