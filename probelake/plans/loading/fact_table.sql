-- uses: tests
SELECT DISTINCT test_name, bucket_month, id, measurement_start_time, test_start_time, probe_cc,
    probe_asn, report_id
FROM measurements SEMI JOIN tests USING (test_name)
