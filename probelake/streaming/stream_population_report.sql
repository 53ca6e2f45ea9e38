-- uses: reported_countries
SELECT probe_cc, year(measurement_start_time)::INT AS year,
    count(DISTINCT (id, measurement_start_time, test_start_time, probe_asn, report_id)) AS count
FROM measurements SEMI JOIN reported_countries USING (probe_cc)
WHERE test_name = 'http_requests' AND measurement_start_time IS NOT NULL
GROUP BY ALL
