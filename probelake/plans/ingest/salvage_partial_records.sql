-- uses: judged_lines
SELECT object_key, line_no, test_name, id, measurement_start_time, test_start_time, probe_cc,
    probe_asn, report_id, bad_fields
FROM judged_lines
WHERE bad_fields IS NOT NULL AND claimed_test = test_name
