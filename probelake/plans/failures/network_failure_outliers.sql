-- uses: outcomes
WITH counts AS (
    SELECT test_name, probe_cc, probe_asn, count(*) AS n, count(*) FILTER (NOT ok) AS failures,
        (sum(n) OVER country)::BIGINT - n AS m,
        sum(failures) OVER country - failures AS peer_failures,
        sum(failures) OVER country / sum(n) OVER country AS p
    FROM outcomes
    GROUP BY test_name, probe_cc, probe_asn
    WINDOW country AS (PARTITION BY test_name, probe_cc)
)
SELECT test_name, probe_cc, probe_asn, n AS outcome_count, failures / n AS failure_rate,
    m AS peer_count, peer_failures / m AS peer_rate,
    (failure_rate - peer_rate) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / m)), 0) AS z_score
FROM counts
WHERE n >= 5 AND m >= 5
