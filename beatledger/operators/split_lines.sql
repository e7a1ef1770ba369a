-- Every raw line, trimmed as `text` and split at every comma. Lists count from 1.
-- uses: white_space
SELECT line_id, source_file, line, ws, trim(line, ws) AS text, string_split(text, ',') AS fields
FROM (SELECT *, (SELECT ws FROM white_space) AS ws FROM incident_lines)
