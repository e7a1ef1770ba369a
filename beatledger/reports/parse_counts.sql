-- uses: white_space
WITH parts AS (
    SELECT
        line_id,
        report,
        trim(line, ws) AS text,
        strpos(text, chr(9)) AS tab,
        trim(substr(text, tab + 1), ws) AS digits,
        if(regexp_full_match(digits, '[+-]?[0-9]+'), try_cast(digits AS BIGINT), NULL) AS amount
    FROM (SELECT *, (SELECT ws FROM white_space) AS ws FROM count_lines)
)
SELECT
    line_id,
    report,
    CASE
        WHEN text = '' THEN 'blank'
        WHEN tab = 0 THEN 'no_tab'
        WHEN amount IS NULL THEN 'bad_count'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', left(text, tab - 1), NULL) AS key,
    if(status = 'ok', amount, NULL) AS n
FROM parts
