-- uses: named_incidents
WITH lacking AS (SELECT * FROM named_incidents ANTI JOIN districts USING (district_id)),
donors AS (SELECT * FROM named_incidents SEMI JOIN districts USING (district_id) WHERE is_placed),
nearest AS (
    SELECT
        lacking.incident_id,
        donors.incident_id AS donor_id,
        donors.district_id AS filled_district_id,
        sqrt(pow(lacking.x_m - donors.x_m, 2) + pow(lacking.y_m - donors.y_m, 2)) AS distance_m
    FROM lacking JOIN donors
        ON donors.x_m >= lacking.x_m - 500 AND donors.x_m - 500 <= lacking.x_m
    WHERE lacking.is_placed AND distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY lacking.incident_id ORDER BY distance_m, donor_id) = 1
)
SELECT incident_id, donor_id, filled_district_id, distance_m
FROM lacking LEFT JOIN nearest USING (incident_id)
