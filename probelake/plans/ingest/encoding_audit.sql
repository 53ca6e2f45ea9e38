-- uses: tests
WITH measured AS (
    SELECT *, len(regexp_extract_all(raw_line::VARCHAR, '\\x[89A-F]')) AS high FROM object_lines
)
SELECT test_name,
    CASE
        WHEN high = 0 THEN 'ascii'
        WHEN try(decode(raw_line)) IS NOT NULL THEN 'utf8'
        ELSE 'other'
    END AS byte_kind,
    count(*) AS line_count, count(DISTINCT object_key) AS object_count,
    sum(octet_length(raw_line))::BIGINT AS total_bytes, sum(high)::BIGINT AS high_bytes
FROM measured
JOIN tests ON contains(object_key, '-' || test_name || '-')
GROUP BY ALL
