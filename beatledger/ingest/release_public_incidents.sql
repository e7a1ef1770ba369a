WITH named AS (
    SELECT
        incident_id, beat_id, district_id,
        nullif(lower(trim(primary_type, ' ')), '') AS type_key,
        nullif(lower(trim(street_block, ' ')), '') AS block,
        coalesce(arrest, false) AS arrested,
        date_trunc('month', occurred_at)::DATE AS month,
        date_trunc('year', occurred_at)::DATE AS year
    FROM incident_records
    WHERE type_key IS NOT NULL AND occurred_at IS NOT NULL
), by_block AS (
    SELECT *, block IS NOT NULL
        AND count(*) OVER (PARTITION BY type_key, arrested, block, month) >= 5 AS at_1
    FROM named
), by_beat AS (
    SELECT *, at_1 OR beat_id IS NOT NULL
        AND count(*) OVER (PARTITION BY at_1, type_key, arrested, beat_id, month) >= 5 AS at_2
    FROM by_block
), by_district AS (
    SELECT *, at_2 OR district_id IS NOT NULL
        AND count(*) OVER (PARTITION BY at_2, type_key, arrested, district_id, year) >= 5 AS at_3
    FROM by_beat
), released AS (
    SELECT
        incident_id,
        (4 - at_1::INT - at_2::INT - at_3::INT)::INT AS level,
        type_key,
        arrested,
        [block, beat_id::VARCHAR, district_id::VARCHAR, 'ALL'][level] AS place,
        if(at_2, month, year) AS period_start
    FROM by_district
    QUALIFY at_3 OR count(*) OVER (PARTITION BY at_3, type_key, arrested, year) >= 5
)
SELECT * FROM (SELECT incident_id FROM incident_records) LEFT JOIN released USING (incident_id)
