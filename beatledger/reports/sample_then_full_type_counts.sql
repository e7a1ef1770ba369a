-- uses: white_space, count_by_type
WITH in_sample AS (
    SELECT ltrim(lower(string_split(trim(line, ws), ',')[6]), ws) AS key, count(*) AS n
    FROM (SELECT line, (SELECT ws FROM white_space) AS ws FROM sample_lines)
    WHERE key <> '' AND NOT contains(key, chr(9))
    GROUP BY key
)
SELECT
    key,
    coalesce(s.n, 0) AS sample_n,
    coalesce(f.n, 0) AS full_n,
    sample_n / sum(s.n) OVER () AS sample_share,
    full_n / sum(f.n) OVER () AS full_share
FROM in_sample AS s FULL JOIN count_by_type AS f USING (key)
