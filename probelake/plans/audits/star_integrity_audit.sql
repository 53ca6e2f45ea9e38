WITH checked_facts AS (
    SELECT f.test_name, f.bucket_month, count(*) AS fact_rows,
        count(*) FILTER (id IS NULL) AS null_ids, count(*) - count(DISTINCT f) AS repeated_facts,
        count(measurement_start_time) - count(m.start_time) AS no_measurement_time,
        count(test_start_time) - count(s.start_time) AS no_test_time,
        count(f.report_id) - count(r.report_id) AS no_report
    FROM lake_facts AS f
    LEFT JOIN (SELECT DISTINCT test_name, bucket_month, start_time FROM lake_times) AS m
        ON m.test_name = f.test_name AND m.bucket_month = f.bucket_month
        AND m.start_time = f.measurement_start_time
    LEFT JOIN (SELECT DISTINCT test_name, bucket_month, start_time FROM lake_times) AS s
        ON s.test_name = f.test_name AND s.bucket_month = f.bucket_month
        AND s.start_time = f.test_start_time
    LEFT JOIN (SELECT DISTINCT test_name, bucket_month, report_id FROM lake_reports) AS r
        ON r.test_name = f.test_name AND r.bucket_month = f.bucket_month
        AND r.report_id = f.report_id
    GROUP BY ALL
), used_times AS (
    SELECT test_name, bucket_month, unnest([measurement_start_time, test_start_time]) AS start_time
    FROM lake_facts
), spare_times AS (
    SELECT test_name, bucket_month, count(start_time) AS unused_times
    FROM lake_times ANTI JOIN used_times USING (test_name, bucket_month, start_time)
    GROUP BY ALL
), spare_reports AS (
    SELECT test_name, bucket_month, count(report_id) AS unused_reports
    FROM lake_reports ANTI JOIN lake_facts USING (test_name, bucket_month, report_id)
    GROUP BY ALL
)
SELECT *,
    no_measurement_time + no_test_time + no_report + unused_times + unused_reports = 0 AS sound
FROM (
    SELECT test_name, bucket_month, coalesce(COLUMNS(* EXCLUDE (test_name, bucket_month)), 0)
    FROM checked_facts
    FULL JOIN spare_times USING (test_name, bucket_month)
    FULL JOIN spare_reports USING (test_name, bucket_month)
)
