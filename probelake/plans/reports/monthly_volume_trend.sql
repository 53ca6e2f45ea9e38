-- uses: facts, tests, calendar
WITH counts AS (
    SELECT grid.test_name, month_start, count(facts.test_name) AS fact_count
    FROM (SELECT unnest((SELECT list(test_name) FROM tests)) AS test_name, * FROM calendar) AS grid
    LEFT JOIN facts ON facts.test_name = grid.test_name
        AND date_trunc('month', measurement_start_time) = month_start
    GROUP BY ALL
)
SELECT *, fact_count - lag(fact_count) OVER in_order AS month_change,
    fact_count / nullif(lag(fact_count, 12) OVER in_order, 0) AS year_ratio,
    (sum(fact_count) OVER in_order)::BIGINT AS running_total
FROM counts
WINDOW in_order AS (PARTITION BY test_name ORDER BY month_start)
