-- The typed incidents with their names as keys, and whether they have a position.
SELECT
    *,
    nullif(lower(trim(primary_type, ' ')), '') AS type_key,
    nullif(lower(trim(street_block, ' ')), '') AS block_key,
    nullif(lower(trim(case_number, ' ')), '') AS case_key,
    coalesce(x_m > 0 AND y_m > 0, false) AS is_placed
FROM incident_records
