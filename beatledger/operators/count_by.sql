SELECT report_channel AS key, count(*) AS n FROM incident_records GROUP BY ALL
