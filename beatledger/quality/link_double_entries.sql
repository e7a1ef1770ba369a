-- uses: named_incidents
WITH RECURSIVE links AS (
    SELECT one.incident_id AS source, other.incident_id AS target
    FROM named_incidents AS one JOIN named_incidents AS other USING (case_key)
    UNION
    SELECT one.incident_id, other.incident_id
    FROM named_incidents AS one
    JOIN named_incidents AS other USING (block_key, type_key, occurred_at)
),
reach AS (
    SELECT incident_id, incident_id AS target FROM named_incidents
    UNION
    SELECT incident_id, links.target FROM reach JOIN links ON reach.target = links.source
)
SELECT incident_id, min(target) AS event_id, count(*) AS event_size FROM reach GROUP BY incident_id
