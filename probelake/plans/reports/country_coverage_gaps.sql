-- uses: tests, calendar
WITH series AS (
    SELECT alpha_2 AS probe_cc, unnest((SELECT list(test_name) FROM tests)) AS test_name
    FROM country_codes
    WHERE alpha_2 IS NOT NULL
), uncovered AS (
    SELECT *, unnest((SELECT list(month_start) FROM calendar)) AS month_start FROM series
    EXCEPT
    SELECT probe_cc, test_name, date_trunc('month', measurement_start_time)::DATE FROM lake_facts
), numbered AS (
    SELECT *, year(month_start) * 12 + month(month_start)
        - row_number() OVER (PARTITION BY probe_cc, test_name ORDER BY month_start) AS run
    FROM uncovered
)
SELECT probe_cc, test_name, min(month_start) AS first_month, max(month_start) AS last_month,
    count(*)::INT AS month_count
FROM numbered
GROUP BY probe_cc, test_name, run
