-- uses: schema_fields, line_objects
WITH records AS (
    SELECT object_key, line_no, doc, doc ->> 'test_name' AS test_name
    FROM line_objects
    WHERE test_name IN (SELECT test_name FROM tests)
), sent AS (
    SELECT object_key, line_no, test_name, member.key AS field, member.type
    FROM records, json_each(doc) AS member
    UNION ALL
    SELECT object_key, line_no, test_name, 'test_keys.' || member.key, member.type
    FROM records, json_each(doc, '$.test_keys') AS member
    WHERE json_type(doc, '$.test_keys') = 'OBJECT'
)
SELECT test_name, field AS field_name,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(*) AS line_count, count(DISTINCT object_key) AS object_count
FROM sent
ANTI JOIN schema_fields USING (test_name, field)
GROUP BY ALL
