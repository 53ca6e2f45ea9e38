WITH judged AS (
    SELECT DISTINCT id, test_name, probe_cc, measurement_start_time,
        CASE
            WHEN test_name IN ('meek_fronted_requests_test', 'vanilla_tor') THEN test_keys.success
            WHEN test_name = 'psiphon' THEN test_keys.failure IS NULL
            WHEN test_name = 'tor' THEN test_keys.or_port_dirauth_accessible > 0
        END::INT AS worked
    FROM measurements
    WHERE test_keys IS NOT NULL AND worked IS NOT NULL AND measurement_start_time IS NOT NULL
)
SELECT probe_cc, year(measurement_start_time)::INT AS year,
    count(*) FILTER (test_name = 'meek_fronted_requests_test') AS meek_count,
    avg(worked) FILTER (test_name = 'meek_fronted_requests_test') AS meek_rate,
    count(*) FILTER (test_name = 'psiphon') AS psiphon_count,
    avg(worked) FILTER (test_name = 'psiphon') AS psiphon_rate,
    count(*) FILTER (test_name = 'tor') AS tor_count,
    avg(worked) FILTER (test_name = 'tor') AS tor_rate,
    count(*) FILTER (test_name = 'vanilla_tor') AS vanilla_tor_count,
    avg(worked) FILTER (test_name = 'vanilla_tor') AS vanilla_tor_rate
FROM judged
GROUP BY ALL
