WITH due AS (
    SELECT DISTINCT start_time, hour(start_time), day(start_time), dayofweek(start_time) + 1,
        week(start_time), month(start_time), year(start_time), test_name, bucket_month
    FROM (SELECT *, unnest([measurement_start_time, test_start_time]) AS start_time FROM lake_facts)
), marked AS (
    SELECT test_name, bucket_month, 'due' AS mark FROM due
    UNION ALL
    SELECT test_name, bucket_month, 'missing' FROM (FROM due EXCEPT ALL FROM lake_times)
    UNION ALL
    SELECT test_name, bucket_month, 'surplus' FROM (FROM lake_times EXCEPT ALL FROM due)
)
SELECT test_name, bucket_month, count(*) FILTER (mark = 'missing') AS missing_rows,
    count(*) FILTER (mark = 'surplus') AS surplus_rows, count(*) FILTER (mark = 'due') AS time_rows
FROM marked
GROUP BY ALL
HAVING time_rows > 0 AND missing_rows + surplus_rows > 0
