-- uses: incident_versions
WITH states AS (
    SELECT
        incident_id,
        step,
        updated_at,
        {
            'deleted': deleted,
            'primary_type': if(deleted, NULL, primary_type),
            'location_type': if(deleted, NULL, location_type),
            'arrest': if(deleted, NULL, arrest),
            'district_id': if(deleted, NULL, district_id)
        } AS state
    FROM incident_versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY incident_id ORDER BY step)
)
SELECT
    incident_id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    state.*,
    updated_at AS valid_from,
    lead(updated_at) OVER in_order AS valid_to,
    lead(step) OVER in_order IS NULL AS is_current
FROM states
WINDOW in_order AS (PARTITION BY incident_id ORDER BY step)
