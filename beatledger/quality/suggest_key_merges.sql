-- `levenshtein` counts bytes, so each pair is first respelled with one byte per character.
-- uses: count_by_location
WITH keys AS (SELECT *, n * 200 >= sum(n) OVER () AS is_common FROM count_by_location),
pairs AS (
    SELECT
        rare.key,
        rare.n,
        common.key AS suggested_key,
        common.n AS suggested_n,
        array_to_string(list_distinct(string_split(rare.key || common.key, '')), '') AS letters
    FROM keys AS rare JOIN keys AS common ON abs(length(rare.key) - length(common.key)) <= 2
    WHERE common.is_common AND NOT rare.is_common AND length(rare.key) >= 4
),
measured AS (
    SELECT
        *,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(key, letters, bytes), translate(suggested_key, letters, bytes))
            AS edits
    FROM pairs
)
SELECT key, n, suggested_key, suggested_n, edits::INTEGER AS distance
FROM measured
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY key ORDER BY edits, suggested_n DESC, suggested_key) = 1
