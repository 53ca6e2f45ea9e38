-- uses: outcomes
WITH daily AS (
    SELECT test_name, probe_cc, probe_asn, measurement_start_time::DATE AS day, count(*) AS n,
        count(*) FILTER (NOT ok) AS failures
    FROM outcomes
    GROUP BY ALL
), marked AS (
    SELECT *, min(day) FILTER (failures * 2 <= n)
        OVER (PARTITION BY test_name, probe_cc, probe_asn ORDER BY day DESC) AS recovered_on
    FROM daily
)
SELECT test_name, probe_cc, probe_asn, min(day) AS first_day, max(day) AS last_day,
    count(*) AS bad_days, sum(n)::BIGINT AS outcome_count, sum(failures)::BIGINT AS failure_count,
    recovered_on
FROM marked
WHERE failures * 2 > n
GROUP BY ALL
HAVING bad_days >= 2
