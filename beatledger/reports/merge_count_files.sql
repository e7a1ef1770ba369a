-- uses: parse_counts
SELECT report, key, sum(n)::BIGINT AS n FROM parse_counts WHERE status = 'ok' GROUP BY report, key
