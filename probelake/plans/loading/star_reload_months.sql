-- uses: loaded_sizes, stored_sizes
WITH backfill AS (
    SELECT * FROM loaded_sizes WHERE bucket_month IN ('2016-04', '2016-05', '2016-06')
)
SELECT test_name, bucket_month, true AS reloaded, fact_rows, time_rows, report_rows FROM backfill
UNION ALL
SELECT test_name, bucket_month, false, fact_rows, time_rows, report_rows
FROM stored_sizes
ANTI JOIN backfill USING (test_name, bucket_month)
