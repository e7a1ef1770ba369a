-- uses: incident_versions
WITH cutoffs AS (
    SELECT DISTINCT date_trunc('week', received_at)::DATE + 7 AS as_of FROM incident_updates
),
known AS (
    SELECT as_of, type_key, arrest, deleted
    FROM cutoffs JOIN incident_versions ON received_at IS NULL OR received_at < as_of
    QUALIFY step = max(step) OVER (PARTITION BY as_of, incident_id)
)
SELECT as_of, type_key, count(*) AS n, count(*) FILTER (arrest) AS arrests
FROM known
WHERE NOT deleted
GROUP BY as_of, type_key
