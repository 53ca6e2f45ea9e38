-- uses: tests
WITH judged AS (
    SELECT bucket_month,
        id IS NULL AS null_id,
        (test_name IN (SELECT test_name FROM tests)) IS NOT TRUE AS other_test,
        measurement_start_time IS NULL OR test_start_time IS NULL AS null_time,
        (measurement_start_time < test_start_time) IS TRUE AS time_order,
        (measurement_start_time::DATE > bucket_date) IS TRUE AS future_time,
        regexp_full_match(probe_cc, '[A-Z]{2}') IS NOT TRUE AS bad_country,
        regexp_full_match(probe_asn, 'AS[0-9]+') IS NOT TRUE AS bad_network,
        (isfinite(test_runtime) AND test_runtime >= 0) IS NOT TRUE AS bad_runtime,
        NOT (null_id OR null_time OR time_order OR future_time OR bad_country OR bad_network
            OR bad_runtime) AND test_name IN (SELECT test_name FROM tests) AS clean_rows
    FROM measurements
)
SELECT bucket_month, count(*) AS row_count, count(nullif(COLUMNS(* EXCLUDE (bucket_month)), false))
FROM judged
GROUP BY bucket_month
