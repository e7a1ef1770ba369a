WITH texts AS (
    SELECT
        incident_id,
        [
            incident_id::VARCHAR, case_number, strftime(occurred_at, '%m/%d/%Y %I:%M:%S %p'),
            street_block, report_channel, primary_type, description, location_type,
            arrest::VARCHAR, domestic::VARCHAR, beat_id::VARCHAR, district_id::VARCHAR,
            x_m::VARCHAR, y_m::VARCHAR, strftime(updated_at, '%m/%d/%Y %I:%M:%S %p')
        ] AS raw,
        [regexp_replace(coalesce(cell, ''), '[\r\n]', ' ', 'g') FOR cell IN raw] AS cells
    FROM incident_records
)
SELECT
    incident_id,
    array_to_string(
        [
            if(regexp_matches(cell, '[,"]'), '"' || replace(cell, '"', '""') || '"', cell)
            FOR cell IN cells
        ],
        ','
    ) AS line
FROM texts
