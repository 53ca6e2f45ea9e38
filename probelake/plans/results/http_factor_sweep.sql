WITH fetched AS (
    SELECT DISTINCT id, test_keys.body_length_match AS matches,
        test_keys.body_proportion AS proportion, test_keys.factor AS factor
    FROM measurements
    WHERE test_name = 'http_requests' AND matches IS NOT NULL AND proportion BETWEEN 0 AND 1
        AND factor BETWEEN 0 AND 1
), tried AS (
    SELECT *, proportion > threshold_percent / 100 AS would_match
    FROM (SELECT *, unnest(range(50, 100, 5))::INT AS threshold_percent FROM fetched)
)
SELECT factor, threshold_percent, count(*) AS judged,
    count(*) FILTER (NOT would_match) AS mismatches,
    count(*) FILTER (matches AND NOT would_match) AS newly_flagged,
    count(*) FILTER (would_match AND NOT matches) AS newly_cleared
FROM tried
GROUP BY ALL
