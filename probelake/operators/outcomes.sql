-- The distinct measurements that have a test, a place, a time and a reported verdict.
SELECT DISTINCT id, test_name, probe_cc, probe_asn, measurement_start_time,
    coalesce(test_keys.success, test_keys.body_length_match) AS ok
FROM measurements
WHERE test_name IS NOT NULL AND probe_cc IS NOT NULL AND probe_asn IS NOT NULL
    AND measurement_start_time IS NOT NULL AND ok IS NOT NULL
