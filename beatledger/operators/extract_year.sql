-- uses: split_lines
SELECT line_id, string_split(string_split(fields[3], ' ')[1], '/')[3] AS key
FROM split_lines
WHERE key IS NOT NULL
