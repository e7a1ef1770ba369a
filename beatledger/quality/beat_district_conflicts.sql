WITH shares AS (
    SELECT
        beat_id,
        district_id AS usual_district_id,
        count(*) / sum(count(*)) OVER (PARTITION BY beat_id) AS usual_share
    FROM incident_records
    WHERE district_id IS NOT NULL
    GROUP BY beat_id, district_id
)
SELECT incident_id, beat_id, district_id, usual_district_id, usual_share
FROM incident_records JOIN shares USING (beat_id)
WHERE usual_share > 0.5 AND district_id <> usual_district_id
