-- uses: tests
WITH lags AS (
    SELECT test_name, (min(bucket_date) - measurement_start_time::DATE)::INT AS lag_days
    FROM measurements SEMI JOIN tests USING (test_name)
    WHERE id IS NOT NULL AND measurement_start_time IS NOT NULL AND bucket_date IS NOT NULL
    GROUP BY test_name, id, measurement_start_time
)
SELECT DISTINCT test_name, lag_days,
    count(*) OVER (PARTITION BY test_name, lag_days) AS measurement_count,
    cume_dist() OVER (PARTITION BY test_name ORDER BY lag_days) AS arrived_share
FROM lags
