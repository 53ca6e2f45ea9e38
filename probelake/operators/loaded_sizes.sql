-- uses: units, unit_records
-- The records of every unit, and the rows of its star tables after a load.
SELECT test_name, bucket_month, coalesce(COLUMNS('_count|_rows'), 0)
FROM units
LEFT JOIN (
    SELECT test_name, bucket_month, count(*) AS record_count,
        count(DISTINCT (id, measurement_start_time, test_start_time, probe_cc, probe_asn,
                        report_id)) AS fact_rows,
        len(list_distinct(list([measurement_start_time]) || list([test_start_time]))) AS time_rows,
        count(DISTINCT (report_id, report_filename)) AS report_rows
    FROM unit_records
    GROUP BY ALL
) USING (test_name, bucket_month)
