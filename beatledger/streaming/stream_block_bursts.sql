WITH filings AS (
    SELECT DISTINCT update_id, lower(trim(street_block, ' ')) AS block_key, occurred_at
    FROM incident_updates
    WHERE change_kind = 'insert' AND occurred_at IS NOT NULL AND block_key <> ''
),
marked AS (
    SELECT
        *,
        lag(occurred_at) OVER (PARTITION BY block_key ORDER BY occurred_at) + INTERVAL 6 HOUR
            < occurred_at AS follows_gap
    FROM filings
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_gap) OVER (PARTITION BY block_key ORDER BY occurred_at) AS run
    FROM marked
)
SELECT block_key, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS n
FROM numbered
GROUP BY block_key, run
HAVING n >= 2
