-- uses: parse_counts
WITH aged AS (
    SELECT line_id, dense_rank() OVER (PARTITION BY report ORDER BY run_date DESC) AS age
    FROM count_lines
)
SELECT
    report,
    key,
    sum(n) FILTER (age = 2)::BIGINT AS previous_n,
    sum(n) FILTER (age = 1)::BIGINT AS current_n,
    coalesce(current_n, 0) - coalesce(previous_n, 0) AS delta,
    CASE
        WHEN previous_n IS NULL THEN 'added'
        WHEN current_n IS NULL THEN 'removed'
        WHEN delta = 0 THEN 'same'
        ELSE 'changed'
    END AS status
FROM parse_counts JOIN aged USING (line_id)
WHERE n IS NOT NULL AND age <= 2
GROUP BY report, key
