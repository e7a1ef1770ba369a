-- uses: unquoted_lines, run_all_reports
WITH keyed AS (
    SELECT
        unnest(['type', 'location', 'year', 'arrest']) AS report,
        unnest([
            ltrim(lower(cells[6]), ws),
            ltrim(lower(cells[8]), ws),
            CASE WHEN cells[1] <> 'ID'
                THEN ltrim(lower(string_split(string_split(cells[3], ' ')[1], '/')[3]), ws)
            END,
            CASE WHEN len(cells) >= 9
                THEN if(lower(cells[9]) = 'true', 'Arrested', 'Not Arrested')
            END
        ]) AS key
    FROM unquoted_lines
),
quoted AS (
    SELECT report, key, count(*) AS n
    FROM keyed
    WHERE key <> '' AND NOT contains(key, chr(9))
    GROUP BY report, key
)
SELECT report, key, coalesce(plain.n, 0) AS plain_n, coalesce(quoted.n, 0) AS quoted_n
FROM run_all_reports AS plain FULL JOIN quoted USING (report, key)
