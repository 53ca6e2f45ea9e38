-- uses: outcomes
WITH rates AS (
    SELECT probe_cc, date_trunc('quarter', measurement_start_time) AS quarter_start,
        count(*) FILTER (NOT ok) / count(*) AS rate
    FROM outcomes
    GROUP BY ALL
)
SELECT a.probe_cc AS cc_a, b.probe_cc AS cc_b, count(*) AS shared_quarters,
    round(corr(a.rate, b.rate), 9) + 0 AS correlation
FROM rates AS a
JOIN rates AS b ON a.quarter_start = b.quarter_start AND a.probe_cc < b.probe_cc
GROUP BY ALL
HAVING shared_quarters >= 4 AND count(DISTINCT a.rate) > 1 AND count(DISTINCT b.rate) > 1
