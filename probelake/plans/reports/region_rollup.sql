-- uses: facts
WITH placed AS (
    SELECT year(measurement_start_time)::INT AS year, probe_cc, probe_asn,
        coalesce((SELECT min(region) FROM country_codes WHERE alpha_2 = probe_cc), 'unknown')
            AS region
    FROM facts
    WHERE measurement_start_time IS NOT NULL
)
SELECT 'country' AS level, year, region, probe_cc, count(*) AS fact_count,
    count(DISTINCT probe_asn) AS network_count
FROM placed GROUP BY year, region, probe_cc
UNION ALL
SELECT 'region', year, region, NULL, count(*), count(DISTINCT probe_asn)
FROM placed GROUP BY year, region
UNION ALL
SELECT 'world', year, NULL, NULL, count(*), count(DISTINCT probe_asn) FROM placed GROUP BY year
