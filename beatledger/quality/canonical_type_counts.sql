-- A name ends at the smallest name that it reaches and that is final or lies on a cycle.
-- uses: named_incidents
WITH RECURSIVE steps AS (
    SELECT lower(trim(old_name, ' ')) AS source, lower(trim(new_name, ' ')) AS target
    FROM type_renames
    WHERE source <> '' AND target <> '' AND source <> target
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY renamed_on DESC NULLS LAST, target) = 1
),
reach AS (
    SELECT source, target FROM steps
    UNION
    SELECT reach.source, steps.target FROM reach JOIN steps ON reach.target = steps.source
),
ends AS (
    SELECT source AS type_key, min(target) AS last_name
    FROM reach
    WHERE target NOT IN (SELECT source FROM steps)
        OR target IN (SELECT source FROM reach WHERE source = target)
    GROUP BY source
)
SELECT
    coalesce(last_name, type_key) AS current_type,
    count(*) AS n,
    count(*) FILTER (arrest) AS arrests,
    count(DISTINCT type_key) AS names_merged
FROM named_incidents LEFT JOIN ends USING (type_key)
WHERE type_key IS NOT NULL
GROUP BY current_type
