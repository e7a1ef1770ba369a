-- Every raw line with its fields as `cells`, quotes honoured; null if the quoting is broken.
-- uses: split_lines
SELECT
    * EXCLUDE (fields),
    CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS cells
FROM split_lines
