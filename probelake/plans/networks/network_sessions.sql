WITH taken AS (
    SELECT DISTINCT id, test_name, probe_cc, probe_asn, measurement_start_time AS t
    FROM measurements
    WHERE test_name IS NOT NULL AND probe_cc IS NOT NULL AND probe_asn IS NOT NULL AND t IS NOT NULL
), paused AS (
    SELECT *, t > lag(t) OVER (PARTITION BY probe_cc, probe_asn ORDER BY t) + INTERVAL 30 MINUTE
        AS after_pause
    FROM taken
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY probe_cc, probe_asn ORDER BY t)
        AS session_no
    FROM paused
)
SELECT probe_cc, probe_asn, min(t) AS first_at, max(t) AS last_at, count(*) AS measurement_count,
    count(DISTINCT test_name) AS test_count
FROM numbered
GROUP BY probe_cc, probe_asn, session_no
