-- uses: facts
SELECT test_name, weekday, hour, count(*) AS fact_count, count(DISTINCT report_id) AS report_count
FROM facts
JOIN (SELECT DISTINCT test_name, start_time AS test_start_time, weekday, hour FROM lake_times)
    USING (test_name, test_start_time)
GROUP BY ALL
