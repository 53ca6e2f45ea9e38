-- uses: tests
WITH reports AS (
    SELECT test_name, test_version, report_id, min(test_start_time) AS started
    FROM measurements SEMI JOIN tests USING (test_name)
    WHERE report_id IS NOT NULL AND test_start_time IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT test_name, date_trunc('quarter', started)::DATE AS quarter_start, test_version,
        count(*) AS report_count
    FROM reports
    GROUP BY ALL
)
SELECT *, report_count / sum(report_count) OVER period AS share,
    report_count = max(report_count) OVER period AS is_leader
FROM counts
WINDOW period AS (PARTITION BY test_name, quarter_start)
