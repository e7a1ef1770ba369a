-- uses: type_location_counts
SELECT
    type_key,
    (row_number() OVER (PARTITION BY type_key ORDER BY n DESC, location_key))::INTEGER AS rank,
    location_key,
    n,
    n / type_n AS share
FROM type_location_counts
QUALIFY rank <= 5
