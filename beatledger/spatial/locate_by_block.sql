-- uses: named_incidents
WITH positions AS (
    SELECT
        block_key,
        avg(x_m) AS x_m,
        avg(y_m) AS y_m,
        sqrt(var_pop(x_m) + var_pop(y_m)) AS spread_m,
        count(*) AS based_on
    FROM named_incidents
    WHERE is_placed
    GROUP BY block_key
)
SELECT incident_id, positions.*
FROM named_incidents JOIN positions USING (block_key)
WHERE NOT is_placed
