-- uses: outcomes
SELECT test_name, probe_cc, probe_asn, min(measurement_start_time) AS first_seen_at,
    max(measurement_start_time) FILTER (ok) AS last_ok_at,
    max(measurement_start_time) FILTER (NOT ok) AS last_failed_at,
    CASE
        WHEN last_failed_at IS NULL OR last_ok_at > last_failed_at THEN 'up'
        WHEN last_ok_at IS NULL OR last_failed_at > last_ok_at THEN 'down'
        ELSE 'mixed'
    END AS status
FROM outcomes
GROUP BY test_name, probe_cc, probe_asn
