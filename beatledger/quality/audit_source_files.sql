-- uses: split_lines
WITH marked AS (
    SELECT
        *,
        lower(fields[1]) = 'id' AS is_header,
        text = 'ID,Case Number,Date,Block,Channel,Primary Type,Description,Location,'
            || 'Arrest,Domestic,Beat,District,X,Y,Updated On' AS is_standard,
        line_id = min(line_id) OVER (PARTITION BY source_file) AS is_first,
        line_id > min(line_id) OVER (PARTITION BY text) AS is_repeat
    FROM split_lines
)
SELECT
    source_file,
    count(*) AS n_lines,
    CASE
        WHEN bool_or(is_first AND is_standard) THEN 'standard'
        WHEN bool_or(is_first AND is_header) THEN 'different'
        ELSE 'missing'
    END AS header_status,
    count(*) FILTER (is_header AND NOT is_first) AS later_headers,
    count(*) FILTER (text <> '' AND len(fields) < 15) AS narrow_lines,
    count(*) FILTER (len(fields) > 15) AS wide_lines,
    count(*) FILTER (is_repeat AND text <> '' AND NOT is_header) AS repeated_lines
FROM marked
GROUP BY source_file
