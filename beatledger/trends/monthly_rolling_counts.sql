-- uses: named_incidents
WITH used AS (
    SELECT incident_id, district_id, type_key, date_trunc('month', occurred_at) AS month
    FROM named_incidents
    WHERE type_key IS NOT NULL AND occurred_at IS NOT NULL AND district_id IS NOT NULL
),
calendar AS (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) AS months FROM used),
counts AS (
    SELECT district_id, type_key, month::DATE AS month, count(incident_id) AS n
    FROM (
        SELECT *, unnest((SELECT months FROM calendar)) AS month
        FROM (SELECT DISTINCT district_id, type_key FROM used)
    )
    LEFT JOIN used USING (district_id, type_key, month)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN row_number() OVER series >= 12
        THEN (sum(n) OVER series - coalesce(sum(n) OVER older, 0))::BIGINT
    END AS trailing_12,
    (sum(n) OVER (PARTITION BY district_id, type_key, year(month) ORDER BY month))::BIGINT
        AS year_to_date,
    lag(n, 12) OVER series AS n_year_before
FROM counts
WINDOW
    series AS (PARTITION BY district_id, type_key ORDER BY month),
    older AS (
        PARTITION BY district_id, type_key ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING
    )
