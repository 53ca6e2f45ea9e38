-- uses: listed_keys, months, tests
WITH fresh AS (
    SELECT DISTINCT bucket_month, object_key, true AS listed_now
    FROM object_listing
    JOIN months ON starts_with(object_key, 'jsonl/' || bucket_month)
    JOIN tests ON contains(object_key, '-' || test_name || '-')
    WHERE NOT regexp_matches(object_key, '[\r\n]')
)
SELECT bucket_month, object_key,
    CASE WHEN listed_now IS NULL THEN 'dropped' WHEN lines IS NULL THEN 'added' ELSE 'kept' END
        AS action,
    coalesce(lines, 0) AS times_listed
FROM fresh
FULL JOIN (SELECT *, count(*) AS lines FROM listed_keys GROUP BY ALL)
    USING (bucket_month, object_key)
