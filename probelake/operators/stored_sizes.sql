-- The rows of each star table in every stored slice.
SELECT test_name, bucket_month, count(f) AS fact_rows, count(t) AS time_rows,
    count(r) AS report_rows
FROM (
    SELECT test_name, bucket_month, 1 AS f FROM lake_facts
    UNION ALL BY NAME SELECT test_name, bucket_month, 1 AS t FROM lake_times
    UNION ALL BY NAME SELECT test_name, bucket_month, 1 AS r FROM lake_reports
)
GROUP BY ALL
