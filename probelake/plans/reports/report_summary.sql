-- uses: facts
SELECT test_name, report_id, count(DISTINCT facts) AS fact_count,
    count(DISTINCT probe_asn) AS network_count, min(measurement_start_time) AS first_at,
    max(measurement_start_time) AS last_at, count(DISTINCT report_filename) AS file_count,
    min(report_filename) AS first_filename
FROM facts
JOIN lake_reports USING (test_name, report_id)
GROUP BY ALL
