-- uses: unit_records
WITH records AS (
    SELECT * FROM unit_records WHERE test_name = 'http_requests' AND bucket_month = '2016-04'
)
SELECT DISTINCT 'test_table' AS table_name, id, measurement_start_time, test_start_time, probe_cc,
    probe_asn, report_id
FROM records
UNION ALL BY NAME
SELECT DISTINCT 'report_table' AS table_name, report_id, report_filename FROM records
UNION ALL BY NAME
SELECT DISTINCT 'start_time_table' AS table_name, start_time, hour(start_time)::INT AS hour,
    day(start_time)::INT AS day, dayofweek(start_time)::INT + 1 AS weekday,
    week(start_time)::INT AS week, month(start_time)::INT AS month, year(start_time)::INT AS year
FROM (SELECT unnest([measurement_start_time, test_start_time]) AS start_time FROM records)
