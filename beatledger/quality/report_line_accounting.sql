-- uses: keyed_lines
WITH per_report AS (
    SELECT
        *,
        unnest(['type', 'location', 'year', 'arrest']) AS report,
        unnest([6, 8, 3, 9]) AS least_width,
        unnest([type_key, location_key, year_key, arrest_key]) AS key
    FROM keyed_lines
),
outcomes AS (
    SELECT
        source_file,
        report,
        CASE
            WHEN text = '' THEN 'blank'
            WHEN len(fields) < least_width THEN 'too_short'
            WHEN report = 'year' AND fields[1] = 'ID' THEN 'header'
            WHEN report = 'year' AND year_token IS NULL THEN 'bad_date'
            WHEN key IS NULL THEN 'bad_key'
            ELSE 'counted'
        END AS outcome
    FROM per_report
)
SELECT
    source_file,
    report,
    count(*) AS lines_read,
    count(*) FILTER (outcome = 'blank') AS blank,
    count(*) FILTER (outcome = 'too_short') AS too_short,
    count(*) FILTER (outcome = 'header') AS header,
    count(*) FILTER (outcome = 'bad_date') AS bad_date,
    count(*) FILTER (outcome = 'bad_key') AS bad_key,
    count(*) FILTER (outcome = 'counted') AS counted
FROM outcomes
GROUP BY source_file, report
