-- uses: facts
WITH dated AS (
    SELECT nullif(probe_cc, 'ZZ') AS probe_cc, nullif(probe_asn, 'AS0') AS probe_asn,
        date_trunc('month', measurement_start_time) AS month
    FROM facts
    WHERE measurement_start_time IS NOT NULL
), homes AS (
    SELECT probe_asn, month, probe_cc AS home
    FROM dated
    WHERE probe_cc IS NOT NULL
    GROUP BY probe_asn, month, probe_cc
    QUALIFY row_number() OVER (PARTITION BY probe_asn, month ORDER BY count(*) DESC, probe_cc) = 1
)
SELECT coalesce(dated.probe_cc, home, 'ZZ') AS probe_cc, year(dated.month)::INT AS year,
    count(dated.probe_cc) AS reported_count, count(*) - count(dated.probe_cc) AS attributed_count
FROM dated
ASOF LEFT JOIN homes USING (probe_asn, month)
GROUP BY 1, 2
