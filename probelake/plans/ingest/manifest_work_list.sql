-- uses: tests, listed_keys
SELECT test_name, bucket_month, object_key,
    contains(object_key, '-' || test_name || '-') AS selected, count(*) AS times_listed
FROM listed_keys
JOIN tests ON contains(object_key, test_name)
GROUP BY ALL
