-- uses: units, unit_keys
SELECT test_name, bucket_month, count(object_key) AS object_count,
    count(object_key) - count(size_bytes) AS absent_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
    max(modified_at) AS last_modified_at
FROM units
LEFT JOIN (SELECT DISTINCT * FROM unit_keys) USING (test_name, bucket_month)
LEFT JOIN object_listing USING (object_key)
GROUP BY test_name, bucket_month
