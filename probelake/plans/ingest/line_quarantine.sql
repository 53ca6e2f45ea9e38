-- uses: judged_lines
SELECT object_key, line_no, test_name,
    CASE
        WHEN regexp_full_match(hex(raw_line), '(20|09)*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_object'
        WHEN bad_fields IS NOT NULL THEN 'bad_field'
        WHEN claimed_test IS DISTINCT FROM test_name THEN 'other_test'
    END AS reason,
    octet_length(raw_line) AS line_bytes
FROM judged_lines
WHERE reason IS NOT NULL
