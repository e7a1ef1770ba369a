-- uses: split_lines
SELECT line_id, len(fields)::INTEGER AS n_fields, fields[1] AS first_field, fields[-1] AS last_field
FROM split_lines
WHERE text <> ''
