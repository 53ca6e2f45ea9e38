-- uses: loaded_sizes, stored_sizes
WITH finished AS (
    SELECT test_name, bucket_month
    FROM load_log
    SEMI JOIN units USING (test_name, bucket_month)
    WHERE outcome = 'written' AND table_name IN ('test_table', 'start_time_table', 'report_table')
    GROUP BY ALL
    HAVING count(DISTINCT table_name) = 3
)
SELECT test_name, bucket_month, 'loaded' AS action, fact_rows, time_rows, report_rows
FROM loaded_sizes
ANTI JOIN finished USING (test_name, bucket_month)
UNION ALL
SELECT test_name, bucket_month, 'kept', coalesce(COLUMNS('_rows'), 0)
FROM finished
LEFT JOIN stored_sizes USING (test_name, bucket_month)
