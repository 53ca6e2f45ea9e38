WITH monthly AS (
    SELECT probe_asn, date_trunc('month', measurement_start_time)::DATE AS month_start, probe_cc
    FROM (SELECT DISTINCT id, probe_asn, probe_cc, measurement_start_time FROM measurements)
    WHERE probe_asn <> 'AS0' AND probe_cc <> 'ZZ' AND measurement_start_time IS NOT NULL
    GROUP BY probe_asn, month_start, probe_cc
    QUALIFY row_number() OVER (PARTITION BY probe_asn, month_start ORDER BY count(*) DESC, probe_cc)
        = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY probe_asn ORDER BY month_start)
        - row_number() OVER (PARTITION BY probe_asn, probe_cc ORDER BY month_start) AS run
    FROM monthly
)
SELECT probe_asn, min(month_start) AS valid_from,
    lead(valid_from) OVER (PARTITION BY probe_asn ORDER BY valid_from) AS valid_to,
    probe_cc, count(*) AS active_months
FROM numbered
GROUP BY probe_asn, probe_cc, run
