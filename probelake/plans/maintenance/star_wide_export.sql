SELECT f.test_name, f.bucket_month, f.id, f.measurement_start_time, f.test_start_time, f.probe_cc,
    f.probe_asn, f.report_id, min(m.year) AS measured_year, min(m.month) AS measured_month,
    min(m.day) AS measured_day, min(s.weekday) AS started_weekday, min(s.hour) AS started_hour,
    min(r.report_filename) AS report_filename, min(c.country_name) AS country_name
FROM lake_facts AS f
LEFT JOIN lake_times AS m ON m.test_name = f.test_name AND m.bucket_month = f.bucket_month
    AND m.start_time = f.measurement_start_time
LEFT JOIN lake_times AS s ON s.test_name = f.test_name AND s.bucket_month = f.bucket_month
    AND s.start_time = f.test_start_time
LEFT JOIN lake_reports AS r ON r.test_name = f.test_name AND r.bucket_month = f.bucket_month
    AND r.report_id = f.report_id
LEFT JOIN country_codes AS c ON c.alpha_2 = f.probe_cc
GROUP BY ALL
