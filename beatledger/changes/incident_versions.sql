-- Stored rows and distinct messages, numbered in version order within each incident.
SELECT
    *,
    coalesce(change_kind = 'delete', false) AS deleted,
    coalesce(nullif(lower(trim(primary_type, ' ')), ''), 'NONE') AS type_key,
    row_number() OVER (incident ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST) AS step,
    step = count(*) OVER incident AS is_last
FROM (SELECT * FROM incident_records UNION ALL BY NAME SELECT DISTINCT * FROM incident_updates)
WINDOW incident AS (PARTITION BY incident_id)
