-- uses: units, unit_keys, unit_records
WITH objects AS (
    SELECT object_key, coalesce(packed, 0) < size_bytes AS broken
    FROM object_listing
    LEFT JOIN (
        SELECT object_key, sum(octet_length(raw_line) + 1) AS packed FROM object_lines GROUP BY ALL
    ) USING (object_key)
), kinds AS (
    SELECT test_name, bucket_month, count(*) FILTER (NOT broken) AS readable_objects,
        count(*) FILTER (broken) AS unreadable_objects,
        count(*) FILTER (broken IS NULL) AS absent_objects
    FROM (SELECT DISTINCT * FROM unit_keys) LEFT JOIN objects USING (object_key)
    GROUP BY ALL
), sizes AS (
    SELECT test_name, bucket_month,
        count(DISTINCT (id, measurement_start_time, test_start_time, probe_cc, probe_asn,
                        report_id)) AS fact_rows,
        len(list_distinct(list([measurement_start_time]) || list([test_start_time]))) AS time_rows,
        count(DISTINCT (report_id, report_filename)) AS report_rows
    FROM unit_records JOIN objects USING (object_key)
    WHERE NOT broken
    GROUP BY ALL
)
SELECT test_name, bucket_month, coalesce(unreadable_objects, 0) = 0 AS finished,
    coalesce(COLUMNS('_objects|_rows'), 0)
FROM units
LEFT JOIN kinds USING (test_name, bucket_month)
LEFT JOIN sizes USING (test_name, bucket_month)
