WITH filings AS (
    SELECT DISTINCT
        update_id,
        coalesce(nullif(lower(trim(primary_type, ' ')), ''), 'NONE') AS type_key,
        occurred_at::DATE AS day,
        received_at::DATE - occurred_at::DATE AS delay
    FROM incident_updates
    WHERE change_kind = 'insert' AND occurred_at::DATE
        BETWEEN (SELECT min(received_at)::DATE FROM incident_updates) AND received_at::DATE
), aged AS (
    SELECT *, as_of - day - 1 AS age
    FROM (SELECT DISTINCT date_trunc('week', received_at)::DATE + 7 AS as_of FROM incident_updates)
    JOIN filings ON day < as_of
), factors AS (
    SELECT
        as_of, k,
        coalesce(count(*) FILTER (delay <= k + 1) / nullif(count(*) FILTER (delay <= k), 0), 1)
            AS factor
    FROM (SELECT as_of, delay, unnest(range(age)) AS k FROM aged)
    GROUP BY ALL
), days AS (
    SELECT as_of, type_key, day, age, count(*) FILTER (delay <= age) AS known_n, count(*) AS n
    FROM aged
    GROUP BY ALL
)
SELECT
    as_of, type_key, day, known_n,
    known_n * coalesce(
        (SELECT product(factor) FROM factors WHERE factors.as_of = days.as_of AND k >= age), 1
    ) AS estimate,
    n AS eventual_n
FROM days
