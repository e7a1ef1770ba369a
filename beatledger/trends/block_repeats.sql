-- uses: named_incidents
SELECT
    incident_id,
    block_key,
    lag(incident_id) OVER in_order AS previous_id,
    (epoch_us(occurred_at) - lag(epoch_us(occurred_at)) OVER in_order) // 1000000 AS gap_seconds,
    count(*) OVER (
        PARTITION BY block_key ORDER BY occurred_at
        RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS prior_30_days
FROM named_incidents
WHERE block_key IS NOT NULL AND occurred_at IS NOT NULL
WINDOW in_order AS (PARTITION BY block_key ORDER BY occurred_at, incident_id)
