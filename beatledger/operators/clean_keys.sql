-- uses: keyed_lines
SELECT line_id, location_key AS key FROM keyed_lines WHERE location_key IS NOT NULL
