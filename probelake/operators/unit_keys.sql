-- uses: tests, listed_keys
-- Each unit's keys, as often as they are listed.
SELECT test_name, bucket_month, object_key
FROM listed_keys
JOIN tests ON contains(object_key, '-' || test_name || '-')
