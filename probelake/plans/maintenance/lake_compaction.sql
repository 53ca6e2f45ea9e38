SELECT test_name, year(measurement_start_time)::INT AS year,
    month(measurement_start_time)::INT AS month, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, count(*) FILTER (month_count > 1) AS cross_month_facts
FROM (
    SELECT * EXCLUDE (bucket_month), count(*) AS copies, count(DISTINCT bucket_month) AS month_count
    FROM lake_facts
    GROUP BY ALL
)
GROUP BY ALL
