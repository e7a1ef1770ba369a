-- uses: named_incidents
WITH used AS (
    SELECT incident_id, type_key, occurred_at, x_m::BIGINT AS x, y_m::BIGINT AS y
    FROM named_incidents
    WHERE is_placed AND type_key IS NOT NULL AND occurred_at IS NOT NULL
),
pairs AS (
    SELECT later.incident_id, earlier.occurred_at AS earlier_at
    FROM (SELECT *, occurred_at::DATE - unnest(range(8))::INTEGER AS day FROM used) AS later
    JOIN used AS earlier ON earlier.type_key = later.type_key AND earlier.occurred_at::DATE = day
    WHERE earlier.occurred_at < later.occurred_at
        AND earlier.occurred_at >= later.occurred_at - INTERVAL 168 HOUR
        AND pow(later.x - earlier.x, 2) + pow(later.y - earlier.y, 2) <= 200 * 200
)
SELECT
    incident_id,
    type_key,
    count(earlier_at) AS forerunners,
    max(earlier_at) AS latest_forerunner_at
FROM used LEFT JOIN pairs USING (incident_id)
GROUP BY incident_id, type_key
