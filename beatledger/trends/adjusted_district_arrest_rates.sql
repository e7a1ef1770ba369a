-- uses: named_incidents
SELECT
    district_id,
    count(*) AS n,
    count(*) FILTER (arrest) AS arrests,
    sum(city_rate) AS expected_arrests,
    arrests / nullif(expected_arrests, 0) AS arrest_ratio
FROM (
    SELECT *, avg(if(arrest, 1, 0)) OVER (PARTITION BY type_key, year(occurred_at)) AS city_rate
    FROM named_incidents
    WHERE type_key IS NOT NULL AND occurred_at IS NOT NULL AND district_id IS NOT NULL
)
GROUP BY district_id
