WITH judged AS (
    SELECT *, coalesce(measurement_start_time < TIMESTAMP '2016-01-01', false) AS goes
    FROM lake_facts
), old_times AS (
    SELECT test_name, bucket_month, instant
    FROM (SELECT *, unnest([[measurement_start_time], [test_start_time]]) AS instant FROM judged)
    GROUP BY ALL HAVING bool_and(goes)
), old_reports AS (
    SELECT test_name, bucket_month, [report_id] AS report FROM judged
    GROUP BY ALL HAVING bool_and(goes)
), stored AS (
    SELECT test_name, bucket_month, 'fact' AS kind, goes FROM judged
    UNION ALL
    SELECT test_name, bucket_month, 'time', old_times.instant IS NOT NULL
    FROM (SELECT *, [start_time] AS instant FROM lake_times)
    LEFT JOIN old_times USING (test_name, bucket_month, instant)
    UNION ALL
    SELECT test_name, bucket_month, 'report', old_reports.report IS NOT NULL
    FROM (SELECT *, [report_id] AS report FROM lake_reports)
    LEFT JOIN old_reports USING (test_name, bucket_month, report)
)
SELECT test_name, bucket_month,
    count(*) FILTER (kind = 'fact' AND goes) AS facts_deleted,
    count(*) FILTER (kind = 'time' AND goes) AS times_deleted,
    count(*) FILTER (kind = 'report' AND goes) AS reports_deleted,
    count(*) FILTER (kind = 'fact' AND NOT goes) AS fact_rows,
    count(*) FILTER (kind = 'time' AND NOT goes) AS time_rows,
    count(*) FILTER (kind = 'report' AND NOT goes) AS report_rows
FROM stored
GROUP BY ALL
