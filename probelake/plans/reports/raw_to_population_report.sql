-- uses: unit_facts, reported_countries
SELECT probe_cc, year(measurement_start_time)::INT AS year, count(*) AS count
FROM (SELECT DISTINCT * EXCLUDE (bucket_month) FROM unit_facts)
SEMI JOIN reported_countries USING (probe_cc)
WHERE test_name = 'http_requests' AND measurement_start_time IS NOT NULL
GROUP BY ALL
