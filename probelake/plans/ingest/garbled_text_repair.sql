-- uses: judged_lines
WITH reread AS (
    SELECT *, try(decode(raw_line)::JSON) AS as_utf8
    FROM judged_lines
    WHERE bad_fields IS NULL AND claimed_test = test_name
)
SELECT object_key, line_no, test_name, field AS field_name,
    json_extract_string(doc, '$.' || field) AS loaded_text,
    json_extract_string(as_utf8, '$.' || field) AS repaired_text
FROM reread
JOIN schema_fields USING (test_name)
WHERE kind = 'text' AND loaded_text != repaired_text
