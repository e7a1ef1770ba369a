-- uses: keyed_lines
SELECT
    line_id,
    type_key,
    location_key,
    year_key,
    arrest_key,
    len(fields) >= 3 AND fields[1] <> 'ID' AND year_token IS NULL AS bad_date
FROM keyed_lines
