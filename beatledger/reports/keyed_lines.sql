-- Every split line with each field as a report key, and the keys of the four reports.
-- uses: split_lines
WITH stripped AS (
    SELECT
        *,
        [ltrim(lower(value), ws) FOR value IN fields] AS candidates,
        string_split(string_split(fields[3], ' ')[1], '/')[3] AS year_token,
        ltrim(lower(year_token), ws) AS year_candidate
    FROM split_lines
)
SELECT
    * EXCLUDE (candidates, year_candidate),
    [if(value = '' OR contains(value, chr(9)), NULL, value) FOR value IN candidates] AS field_keys,
    field_keys[6] AS type_key,
    field_keys[8] AS location_key,
    CASE
        WHEN fields[1] <> 'ID' AND year_candidate <> '' AND NOT contains(year_candidate, chr(9))
        THEN year_candidate
    END AS year_key,
    CASE
        WHEN lower(fields[9]) = 'true' THEN 'Arrested'
        WHEN len(fields) >= 9 THEN 'Not Arrested'
    END AS arrest_key,
    text <> '' AND fields[1] <> 'ID' AS is_data
FROM stripped
