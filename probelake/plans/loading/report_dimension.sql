-- uses: tests
SELECT DISTINCT test_name, bucket_month, report_id, report_filename
FROM measurements SEMI JOIN tests USING (test_name)
