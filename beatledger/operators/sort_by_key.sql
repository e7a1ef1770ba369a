-- uses: sum_by_key
SELECT * FROM sum_by_key ORDER BY key
