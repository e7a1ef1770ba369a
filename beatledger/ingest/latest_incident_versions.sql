-- uses: checked_lines
SELECT
    incident_id,
    line_id,
    occurred_at,
    primary_type,
    location_type,
    arrest,
    updated_at,
    count(*) OVER incident AS n_lines,
    count(DISTINCT text) OVER incident AS n_versions
FROM checked_lines
WHERE reason IS NULL
WINDOW incident AS (PARTITION BY incident_id)
QUALIFY row_number() OVER (incident ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
