WITH used AS (
    SELECT incident_id, district_id, year(occurred_at)::INTEGER AS year, arrest
    FROM incident_records SEMI JOIN districts USING (district_id)
    WHERE occurred_at IS NOT NULL
),
rates AS (
    SELECT
        district_id,
        year,
        district_name,
        division,
        count(incident_id) AS n,
        count(*) FILTER (arrest) AS arrests,
        if(residents > 0, n * 100000 / residents, NULL) AS rate
    FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM used)) AS year FROM districts)
    LEFT JOIN used USING (district_id, year)
    GROUP BY district_id, year, district_name, division, residents
)
SELECT
    *,
    if(rate IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY rate DESC NULLS LAST))::INTEGER
        AS rate_rank
FROM rates
