WITH filings AS (
    SELECT *, (SELECT max(updated_at) FROM incident_updates) AS feed_end
    FROM incident_updates
    WHERE change_kind = 'insert'
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at, update_id) = 1
), watched AS (
    SELECT
        coalesce(nullif(lower(trim(f.primary_type, ' ')), ''), 'NONE') AS type_key,
        coalesce(e.updated_at, feed_end) AS ended_at,
        ((epoch_us(ended_at) - epoch_us(f.updated_at)) // 86400000000)::INT AS days,
        coalesce(e.change_kind != 'delete', false) AS arrested
    FROM filings f
    LEFT JOIN (SELECT * FROM incident_updates WHERE change_kind = 'delete' OR arrest) e
        ON e.incident_id = f.incident_id
        AND (e.updated_at, e.update_id) >= (f.updated_at, f.update_id)
    QUALIFY row_number() OVER (PARTITION BY f.incident_id ORDER BY e.updated_at, e.update_id) = 1
), steps AS (
    SELECT
        type_key, days,
        sum(count(*)) OVER (PARTITION BY type_key ORDER BY days DESC)::BIGINT AS at_risk,
        count(*) FILTER (arrested) AS arrests,
        count(*) FILTER (NOT arrested) AS censored
    FROM watched
    GROUP BY type_key, days
)
SELECT *, 1 - product(1 - arrests / at_risk) OVER (PARTITION BY type_key ORDER BY days)
    AS arrested_share
FROM steps
