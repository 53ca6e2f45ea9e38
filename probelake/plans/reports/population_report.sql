-- uses: facts, months, reported_countries
WITH times AS (
    SELECT DISTINCT start_time, hour, day, weekday, week, month, year
    FROM lake_times SEMI JOIN months USING (bucket_month)
    WHERE test_name = 'http_requests'
)
SELECT probe_cc, year, count(*) AS count
FROM facts
SEMI JOIN reported_countries USING (probe_cc)
JOIN times ON measurement_start_time = start_time
WHERE test_name = 'http_requests'
GROUP BY ALL
