-- Every raw line with its typed values and the reason to reject it, if any.
-- uses: unquoted_lines
WITH readings AS (
    SELECT
        *,
        [nullif(trim(cell, ' '), '') FOR cell IN cells] AS texts,
        [
            if(regexp_full_match(cell, '[0-9]{1,18}'), try_cast(cell AS BIGINT), NULL)
            FOR cell IN texts
        ] AS numbers,
        [
            CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END
            FOR cell IN texts
        ] AS flags,
        [
            CASE
                WHEN regexp_full_match(cell, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M')
                AND cell[7:10] >= '1900'
                THEN try_strptime(cell, '%m/%d/%Y %I:%M:%S %p')
            END
            FOR cell IN texts
        ] AS times
    FROM unquoted_lines
)
SELECT
    line_id,
    source_file,
    line,
    text,
    CASE
        WHEN text = '' THEN 'blank'
        WHEN cells IS NULL THEN 'bad_quotes'
        WHEN lower(texts[1]) = 'id' THEN 'header'
        WHEN len(cells) <> 15 THEN 'wrong_width'
        WHEN numbers[1] IS NULL THEN 'bad_id'
        WHEN times[3] IS NULL THEN 'bad_date'
    END AS reason,
    numbers[1] AS incident_id,
    texts[2] AS case_number,
    times[3] AS occurred_at,
    texts[4] AS street_block,
    texts[5] AS report_channel,
    texts[6] AS primary_type,
    texts[7] AS description,
    texts[8] AS location_type,
    flags[9] AS arrest,
    flags[10] AS domestic,
    numbers[11] AS beat_id,
    numbers[12] AS district_id,
    if(length(texts[13]) <= 9, numbers[13], NULL)::INTEGER AS x_m,
    if(length(texts[14]) <= 9, numbers[14], NULL)::INTEGER AS y_m,
    times[15] AS updated_at
FROM readings
