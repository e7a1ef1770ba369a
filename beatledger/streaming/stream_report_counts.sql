-- uses: run_all_reports
SELECT * FROM run_all_reports
