-- uses: months
-- The lines of the monthly manifests.
SELECT bucket_month, object_key
FROM manifest_lines
JOIN months ON manifest_name = 'keys/object_keys_' || bucket_month || '.dat'
