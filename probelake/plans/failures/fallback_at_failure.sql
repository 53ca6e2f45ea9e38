-- uses: outcomes
SELECT failed.id, failed.probe_cc, failed.probe_asn, failed.measurement_start_time AS failed_at,
    max(meek.measurement_start_time) AS fallback_at,
    last(meek.ok ORDER BY meek.measurement_start_time, meek.ok) AS fallback_ok
FROM (FROM outcomes WHERE test_name = 'vanilla_tor' AND NOT ok) AS failed
LEFT JOIN (FROM outcomes WHERE test_name = 'meek_fronted_requests_test') AS meek
    ON meek.probe_cc = failed.probe_cc AND meek.probe_asn = failed.probe_asn
    AND meek.measurement_start_time <= failed.measurement_start_time
    AND meek.measurement_start_time >= failed.measurement_start_time - INTERVAL 24 HOUR
GROUP BY ALL
