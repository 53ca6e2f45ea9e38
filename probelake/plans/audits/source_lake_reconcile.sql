-- uses: units, unit_facts
WITH stored AS (
    SELECT test_name, bucket_month, id, measurement_start_time, test_start_time, probe_cc,
        probe_asn, report_id
    FROM lake_facts
), placed AS (
    SELECT *, 'both' AS place FROM (FROM unit_facts INTERSECT FROM stored)
    UNION ALL SELECT *, 'source' FROM (FROM unit_facts EXCEPT FROM stored)
    UNION ALL SELECT *, 'lake' FROM (FROM stored EXCEPT FROM unit_facts)
)
SELECT test_name, bucket_month,
    count(*) FILTER (place = 'both') AS in_both,
    count(*) FILTER (place = 'source') AS only_source,
    count(*) FILTER (place = 'lake') AS only_lake,
    coalesce(len(list_intersect(
        list(id) FILTER (place = 'source' AND id IS NOT NULL), list(id) FILTER (place = 'lake')
    )), 0) AS changed_ids,
    only_source + only_lake > 0 AS needs_reload
FROM units
LEFT JOIN placed USING (test_name, bucket_month)
GROUP BY test_name, bucket_month
