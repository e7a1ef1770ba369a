-- uses: split_lines
SELECT line_id, lower(fields[8]) AS key FROM split_lines WHERE len(fields) >= 8
