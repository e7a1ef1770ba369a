SELECT district_id, window_start, count(*) AS n, count(*) FILTER (arrest) AS arrests
FROM (
    SELECT district_id, arrest, occurred_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM (SELECT DISTINCT * FROM incident_updates)
    WHERE change_kind = 'insert' AND occurred_at IS NOT NULL AND district_id IS NOT NULL
)
GROUP BY district_id, window_start
