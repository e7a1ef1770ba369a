-- uses: incident_versions
SELECT * EXCLUDE (update_id, received_at, change_kind, deleted, type_key, step, is_last)
FROM incident_versions
WHERE is_last AND NOT deleted
