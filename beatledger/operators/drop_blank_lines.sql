-- uses: split_lines
SELECT line_id, text AS line FROM split_lines WHERE text <> ''
