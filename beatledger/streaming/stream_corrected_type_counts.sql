-- uses: incident_versions
SELECT type_key, count(*) AS n, count(*) FILTER (arrest) AS arrests
FROM incident_versions
WHERE is_last AND NOT deleted
GROUP BY type_key
