SELECT
    incident_id,
    update_id,
    updated_at,
    change_kind = 'delete' AS deleted,
    if(deleted, NULL, occurred_at) AS occurred_at,
    if(deleted, NULL, primary_type) AS primary_type,
    if(deleted, NULL, location_type) AS location_type,
    if(deleted, NULL, arrest) AS arrest,
    if(deleted, NULL, district_id) AS district_id
FROM incident_updates
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC, update_id DESC) = 1
