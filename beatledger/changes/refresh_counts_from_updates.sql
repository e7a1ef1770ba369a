-- uses: incident_versions, white_space
WITH keyed AS (
    SELECT
        update_id IS NULL AS is_before,
        is_last AND NOT deleted AS is_after,
        unnest(['type', 'location', 'year', 'arrest']) AS report,
        unnest([
            ltrim(lower(primary_type), ws),
            ltrim(lower(location_type), ws),
            year(occurred_at)::VARCHAR,
            if(arrest, 'Arrested', 'Not Arrested')
        ]) AS key
    FROM (SELECT *, (SELECT ws FROM white_space) AS ws FROM incident_versions)
)
SELECT
    report,
    key,
    count(*) FILTER (is_before) AS n_before,
    count(*) FILTER (is_after) - n_before AS delta,
    count(*) FILTER (is_after) AS n_after
FROM keyed
WHERE (is_before OR is_after) AND key <> '' AND NOT contains(key, chr(9))
GROUP BY report, key
