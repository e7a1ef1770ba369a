-- uses: keyed_lines
SELECT line_id, arrest_key AS key FROM keyed_lines WHERE arrest_key IS NOT NULL
