-- uses: incident_versions
SELECT from_type, to_type, count(*) AS moves, count(DISTINCT incident_id) AS incidents
FROM (
    SELECT
        incident_id,
        lag(type_key) OVER (PARTITION BY incident_id ORDER BY step) AS from_type,
        type_key AS to_type
    FROM incident_versions
    WHERE NOT deleted
)
WHERE from_type <> to_type
GROUP BY from_type, to_type
