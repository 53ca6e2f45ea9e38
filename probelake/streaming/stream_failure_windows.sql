-- uses: outcomes
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, measurement_start_time)
        - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM outcomes
)
SELECT test_name, probe_cc, window_start, count(*) AS outcome_count,
    count(*) FILTER (NOT ok) AS failure_count, failure_count / outcome_count AS failure_rate
FROM placed
GROUP BY test_name, probe_cc, window_start
