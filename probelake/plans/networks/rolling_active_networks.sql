WITH seen AS (
    SELECT DISTINCT probe_cc, probe_asn, measurement_start_time::DATE AS seen_on
    FROM measurements
    WHERE probe_asn IS NOT NULL
)
SELECT days.probe_cc, measured_on, count(*) FILTER (seen_on = measured_on) AS networks_today,
    count(DISTINCT probe_asn) AS networks_30d
FROM (SELECT DISTINCT probe_cc, seen_on AS measured_on FROM seen) AS days
JOIN seen ON seen.probe_cc = days.probe_cc AND seen_on BETWEEN measured_on - 29 AND measured_on
GROUP BY ALL
