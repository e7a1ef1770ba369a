-- uses: named_incidents
WITH rules AS (
    SELECT [
        'missing_time', 'missing_type', 'missing_arrest', 'unknown_district', 'unplaced',
        'updated_before_occurred', 'shared_case_number'
    ] AS titles
),
outcomes AS (
    SELECT
        incident_id,
        unnest((SELECT titles FROM rules)) AS rule,
        unnest([
            occurred_at IS NULL,
            type_key IS NULL,
            arrest IS NULL,
            district_id IS NULL OR district_id NOT IN (SELECT district_id FROM districts),
            NOT is_placed,
            updated_at < occurred_at,
            case_rows > 1
        ]) AS is_broken
    FROM (SELECT *, count(case_key) OVER (PARTITION BY case_key) AS case_rows FROM named_incidents)
)
SELECT
    rule,
    count(incident_id) AS checked,
    count(*) FILTER (is_broken) AS failed,
    min(incident_id) FILTER (is_broken) AS first_incident_id
FROM (SELECT unnest(titles) AS rule FROM rules) LEFT JOIN outcomes USING (rule)
GROUP BY rule
