-- uses: unit_keys, judged_lines
-- Each unit's records, as often as their keys are listed.
SELECT test_name, bucket_month, object_key, id, measurement_start_time, test_start_time, probe_cc,
    probe_asn, report_id, report_filename
FROM unit_keys
JOIN judged_lines USING (test_name, object_key)
WHERE bad_fields IS NULL AND claimed_test = test_name
