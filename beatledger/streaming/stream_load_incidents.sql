-- uses: checked_lines
SELECT DISTINCT text AS line, incident_id, occurred_at, primary_type, arrest, updated_at
FROM checked_lines
WHERE reason IS NULL
