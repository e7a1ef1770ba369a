-- uses: named_incidents
SELECT
    *,
    row_number() OVER ranking AS position,
    (sum(n) OVER ranking)::BIGINT AS cumulative_n,
    cumulative_n / sum(n) OVER () AS cumulative_share
FROM (SELECT block_key, count(*) AS n FROM named_incidents WHERE block_key IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY n DESC, block_key)
