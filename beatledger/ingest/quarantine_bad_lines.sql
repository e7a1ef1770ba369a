-- uses: checked_lines
SELECT line_id, source_file, reason, line FROM checked_lines WHERE reason IS NOT NULL
