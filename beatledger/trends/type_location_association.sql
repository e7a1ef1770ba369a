-- uses: type_location_counts
SELECT
    type_key,
    location_key,
    n,
    type_n * location_n / sum(n) OVER () AS expected,
    n / expected AS lift,
    n / location_n AS share_of_location
FROM type_location_counts
