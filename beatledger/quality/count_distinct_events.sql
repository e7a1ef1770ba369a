-- uses: link_double_entries, white_space
SELECT report, key, count(*) AS records, count(*) FILTER (incident_id = event_id) AS events
FROM (
    SELECT
        incident_id,
        unnest(['type', 'location', 'year', 'arrest']) AS report,
        unnest([
            ltrim(lower(primary_type), ws),
            ltrim(lower(location_type), ws),
            year(occurred_at)::VARCHAR,
            if(arrest, 'Arrested', 'Not Arrested')
        ]) AS key
    FROM (SELECT *, (SELECT ws FROM white_space) AS ws FROM incident_records)
)
JOIN link_double_entries USING (incident_id)
WHERE key <> '' AND NOT contains(key, chr(9))
GROUP BY report, key
