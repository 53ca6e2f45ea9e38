-- uses: tests
SELECT *, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
    dayofweek(start_time)::INT + 1 AS weekday, week(start_time)::INT AS week,
    month(start_time)::INT AS month, year(start_time)::INT AS year
FROM (
    SELECT test_name, bucket_month, measurement_start_time AS start_time FROM measurements
    UNION
    SELECT test_name, bucket_month, test_start_time FROM measurements
)
SEMI JOIN tests USING (test_name)
