-- uses: checked_lines
SELECT * EXCLUDE (line_id, source_file, line, text, reason) FROM checked_lines WHERE reason IS NULL
