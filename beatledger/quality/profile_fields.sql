-- uses: split_lines
WITH counted AS (
    SELECT field_index, value, count(*) AS n
    FROM (
        SELECT unnest(range(len(fields)))::INTEGER AS field_index, unnest(fields) AS value
        FROM split_lines
        WHERE text <> '' AND fields[1] <> 'ID'
    )
    GROUP BY field_index, value
)
SELECT
    field_index,
    sum(n)::BIGINT AS n_present,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty,
    count(*) FILTER (value <> '') AS n_distinct,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_n
FROM counted
GROUP BY field_index
