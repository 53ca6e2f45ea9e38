-- uses: unit_records, stored_sizes
WITH recent AS (
    SELECT object_key FROM object_listing WHERE modified_at >= TIMESTAMP '2020-01-01'
), grown AS (
    SELECT test_name, bucket_month, count(DISTINCT object_key) AS new_objects
    FROM unit_keys SEMI JOIN recent USING (object_key)
    GROUP BY ALL
), added AS (
    SELECT test_name, bucket_month,
        count(DISTINCT (id, measurement_start_time, test_start_time, probe_cc, probe_asn,
                        report_id)) AS facts,
        len(list_distinct(list([measurement_start_time]) || list([test_start_time]))) AS times,
        count(DISTINCT (report_id, report_filename)) AS reports
    FROM unit_records SEMI JOIN recent USING (object_key)
    GROUP BY ALL
)
SELECT test_name, bucket_month, new_objects,
    coalesce(facts, 0) AS facts_added,
    coalesce(times, 0) AS times_added,
    coalesce(reports, 0) AS reports_added,
    facts_added + coalesce(stored_sizes.fact_rows, 0) AS fact_rows,
    times_added + coalesce(stored_sizes.time_rows, 0) AS time_rows,
    reports_added + coalesce(stored_sizes.report_rows, 0) AS report_rows
FROM grown
LEFT JOIN added USING (test_name, bucket_month)
LEFT JOIN stored_sizes USING (test_name, bucket_month)
