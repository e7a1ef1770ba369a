-- uses: named_incidents
WITH used AS (
    SELECT incident_id, type_key, isodow(occurred_at) AS weekday, hour(occurred_at) AS hour
    FROM named_incidents
    WHERE type_key IS NOT NULL AND occurred_at IS NOT NULL
),
slots AS (
    SELECT *, unnest(range(24)) AS hour
    FROM (SELECT DISTINCT type_key, unnest(range(1, 8)) AS weekday FROM used)
)
SELECT
    type_key,
    weekday::INTEGER AS weekday,
    hour::INTEGER AS hour,
    count(incident_id) AS n,
    n / sum(count(incident_id)) OVER (PARTITION BY type_key) AS share
FROM slots LEFT JOIN used USING (type_key, weekday, hour)
GROUP BY type_key, weekday, hour
