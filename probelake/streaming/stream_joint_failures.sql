SELECT DISTINCT id, probe_cc, probe_asn, measurement_start_time AS failed_at
FROM measurements AS tunnel
WHERE test_name = 'vanilla_tor' AND NOT test_keys.success AND EXISTS (
    SELECT 1
    FROM measurements AS web
    WHERE web.test_name = 'http_requests' AND NOT web.test_keys.body_length_match
        AND web.probe_cc = tunnel.probe_cc AND web.probe_asn = tunnel.probe_asn
        AND web.measurement_start_time >= tunnel.measurement_start_time - INTERVAL 30 MINUTE
        AND web.measurement_start_time <= tunnel.measurement_start_time + INTERVAL 30 MINUTE
)
