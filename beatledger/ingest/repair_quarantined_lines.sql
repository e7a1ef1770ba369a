-- uses: checked_lines
WITH mended AS (
    SELECT
        *,
        regexp_replace(text, '^#?(\d+)(?:\.0+)?,', '\1,') AS with_id,
        regexp_replace(with_id, '^([^,]*,[^,]*,)(\d{4})-(\d\d)-(\d\d),', '\1\3/\4/\2,') AS dated,
        regexp_replace(dated, '^([^,]*,[^,]*,\d\d/\d\d/\d{4}),', '\1 12:00:00 AM,') AS timed,
        regexp_replace(timed, ', +"([^",])', ',"\1', 'g') AS closed_up,
        regexp_replace(closed_up, ',([^",]+)"([^",]+),', ',"\1""\2",', 'g') AS quoted,
        regexp_replace(quoted, '( [AP]M),+$', '\1') AS final
    FROM checked_lines
    WHERE reason IS NOT NULL
),
split AS (
    SELECT
        *,
        [
            trim(if(starts_with(cell, '"'), cell[2:-2], cell), ' ')
            FOR cell IN regexp_extract_all(final || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS cells
    FROM mended
    WHERE regexp_full_match(final || ',', '(("([^"]|"")*"|[^",]*),){15}')
)
SELECT
    line_id,
    source_file,
    final AS line,
    reason,
    concat_ws(
        ',',
        if(with_id <> text, 'decorated_id', NULL),
        if(dated <> with_id, 'iso_date', NULL),
        if(timed <> dated, 'midnight_assumed', NULL),
        if(closed_up <> timed, 'space_before_quote', NULL),
        if(quoted <> closed_up, 'stray_quote', NULL),
        if(final <> quoted, 'trailing_commas', NULL)
    ) AS repairs
FROM split
WHERE regexp_full_match(cells[1], '\d{1,18}')
    AND regexp_full_match(cells[3], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M')
    AND year(try_strptime(cells[3], '%m/%d/%Y %I:%M:%S %p')) >= 1900
