SELECT test_name, id, count(*) AS row_count,
    count(DISTINCT (measurement_start_time, test_start_time, probe_cc, probe_asn, report_id))
        AS variant_count,
    count(DISTINCT bucket_month) AS month_count,
    min(bucket_month) AS first_month, max(bucket_month) AS last_month,
    concat_ws(
        ',',
        if(count(DISTINCT [measurement_start_time]) > 1, 'measurement_start_time', NULL),
        if(count(DISTINCT [test_start_time]) > 1, 'test_start_time', NULL),
        if(count(DISTINCT [probe_cc]) > 1, 'probe_cc', NULL),
        if(count(DISTINCT [probe_asn]) > 1, 'probe_asn', NULL),
        if(count(DISTINCT [report_id]) > 1, 'report_id', NULL)
    ) AS differing_columns
FROM lake_facts
WHERE id IS NOT NULL
GROUP BY test_name, id
HAVING variant_count > 1 OR month_count > 1
