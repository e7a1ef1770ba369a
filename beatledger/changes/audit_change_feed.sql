WITH messages AS (
    SELECT *, count(*) AS deliveries FROM incident_updates GROUP BY ALL
), versions AS (
    SELECT
        incident_id, update_id, received_at, updated_at, change_kind, deliveries,
        row(
            case_number, occurred_at, street_block, report_channel, primary_type, description,
            location_type, arrest, domestic, beat_id, district_id, x_m, y_m
        ) AS content
    FROM (SELECT * FROM messages UNION ALL BY NAME SELECT * FROM incident_records)
), ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST, incident_id
    ) AS newness
    FROM versions
), met AS (
    SELECT *, max(newness) OVER (
        PARTITION BY incident_id ORDER BY received_at NULLS FIRST, update_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS held_newness
    FROM ranked
)
SELECT
    met.update_id, met.incident_id, met.deliveries, held.update_id AS held_update_id,
    CASE
        WHEN held.newness > met.newness THEN 'stale'
        WHEN held.newness IS NULL AND met.change_kind != 'insert' THEN 'unknown_incident'
        WHEN held.change_kind = 'delete' THEN 'after_delete'
        WHEN held.newness IS NOT NULL AND met.change_kind = 'insert' THEN 'repeated_insert'
        WHEN met.change_kind NOT IN ('insert', 'delete')
            AND met.content IS NOT DISTINCT FROM held.content THEN 'no_change'
        ELSE 'ok'
    END AS finding
FROM met LEFT JOIN ranked held ON held.newness = met.held_newness
WHERE met.update_id IS NOT NULL
