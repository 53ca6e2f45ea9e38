-- uses: schema_fields, line_objects
-- Each raw line under each test that its key names, with its wrongly typed fields and UTC times.
WITH fields AS (
    SELECT object_key, line_no, test_name, field, kind,
        json_type(doc, '$.' || field) AS found,
        json_extract_string(doc, '$.' || field) AS text,
        regexp_extract(
            text, '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS parts,
        try_cast(parts['hours'] AS INT) * 60 + try_cast(parts['minutes'] AS INT) AS minutes_off,
        try_cast(parts['clock'] AS TIMESTAMP)
            - to_minutes(if(parts['sign'] = '-', -1, 1) * coalesce(minutes_off, 0)) AS utc_time,
        coalesce(found, 'NULL') = 'NULL' OR CASE kind
            WHEN 'text' THEN true
            WHEN 'object' THEN found = 'OBJECT'
            WHEN 'boolean' THEN found = 'BOOLEAN'
            WHEN 'double' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'int' THEN found LIKE '%BIGINT' AND try_cast(text AS INT) IS NOT NULL
            WHEN 'bigint' THEN found LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'date' THEN text LIKE '____-__-__' AND try_cast(text AS DATE) IS NOT NULL
            WHEN 'time' THEN utc_time IS NOT NULL
        END AS fits
    FROM line_objects
    JOIN schema_fields ON contains(object_key, '-' || test_name || '-')
), verdicts AS (
    SELECT object_key, line_no, test_name,
        string_agg(field, ',' ORDER BY field) FILTER (NOT fits) AS bad_fields,
        max(utc_time) FILTER (field = 'measurement_start_time') AS measurement_start_time,
        max(utc_time) FILTER (field = 'test_start_time') AS test_start_time
    FROM fields
    GROUP BY ALL
)
SELECT *,
    doc ->> 'test_name' AS claimed_test, doc ->> 'id' AS id, doc ->> 'probe_cc' AS probe_cc,
    doc ->> 'probe_asn' AS probe_asn, doc ->> 'report_id' AS report_id,
    doc ->> 'report_filename' AS report_filename
FROM verdicts
JOIN line_objects USING (object_key, line_no)
