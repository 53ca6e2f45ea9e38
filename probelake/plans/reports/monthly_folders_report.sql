-- uses: facts, months, reported_countries, tests
WITH times AS (
    SELECT DISTINCT test_name, start_time AS measurement_start_time, hour, day, weekday, week,
        month, year
    FROM lake_times SEMI JOIN months USING (bucket_month)
)
SELECT test_name, probe_cc, year, count(*) AS count
FROM facts
SEMI JOIN tests USING (test_name)
SEMI JOIN reported_countries USING (probe_cc)
JOIN times USING (test_name, measurement_start_time)
GROUP BY ALL
