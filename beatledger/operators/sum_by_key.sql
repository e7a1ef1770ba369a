-- uses: parse_counts
SELECT key, sum(n)::BIGINT AS n FROM parse_counts WHERE status = 'ok' GROUP BY key
