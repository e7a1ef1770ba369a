SELECT
    filing.update_id,
    filing.incident_id,
    filing.updated_at AS filed_at,
    min(follow_up.updated_at) AS arrest_recorded_at,
    (epoch_us(arrest_recorded_at) - epoch_us(filed_at)) // 1000000 AS wait_seconds
FROM incident_updates AS filing
LEFT JOIN incident_updates AS follow_up
    ON follow_up.incident_id = filing.incident_id
    AND follow_up.change_kind = 'update'
    AND follow_up.arrest
    AND follow_up.updated_at BETWEEN filing.updated_at AND filing.updated_at + INTERVAL 720 HOUR
WHERE filing.change_kind = 'insert' AND filing.arrest IS NOT true
GROUP BY filing.update_id, filing.incident_id, filing.updated_at
