-- uses: unit_keys
WITH wanted AS (
    SELECT object_key, count(DISTINCT bucket_month) AS month_count FROM unit_keys GROUP BY ALL
), relevant AS (
    SELECT * FROM object_listing SEMI JOIN tests ON contains(object_key, '-' || test_name || '-')
), fetched AS (
    SELECT object_key, sum(octet_length(raw_line) + 1)::BIGINT AS bytes
    FROM object_lines
    GROUP BY ALL
), findings AS (
    SELECT object_key,
        unnest([
            if(month_count > 0 AND size_bytes IS NULL, 'missing', NULL),
            if(month_count > 0 AND size_bytes = 0, 'empty', NULL),
            if(month_count > 0 AND size_bytes <> coalesce(bytes, 0), 'size_mismatch', NULL),
            if(month_count > 1, 'several_months', NULL),
            if(month_count IS NULL, 'forgotten', NULL)
        ]) AS finding,
        size_bytes, coalesce(bytes, 0) AS fetched_bytes
    FROM wanted
    FULL JOIN relevant USING (object_key)
    LEFT JOIN fetched USING (object_key)
)
SELECT * FROM findings WHERE finding IS NOT NULL
