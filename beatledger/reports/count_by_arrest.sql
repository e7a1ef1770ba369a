-- uses: keyed_lines
SELECT arrest_key AS key, count(*) AS n FROM keyed_lines WHERE key IS NOT NULL GROUP BY key
