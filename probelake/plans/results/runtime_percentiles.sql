-- uses: tests
WITH sorted AS (
    SELECT test_name, test_version, count(*) AS n, list(test_runtime ORDER BY test_runtime) AS runs
    FROM (SELECT DISTINCT id, test_name, test_version, test_runtime FROM measurements)
    SEMI JOIN tests USING (test_name)
    WHERE isfinite(test_runtime) AND test_runtime >= 0
    GROUP BY ALL
)
SELECT test_name, test_version, n AS measurement_count, runs[(n * 50 + 99) // 100] AS p50,
    runs[(n * 90 + 99) // 100] AS p90, runs[(n * 99 + 99) // 100] AS p99, runs[n] AS max_runtime
FROM sorted
