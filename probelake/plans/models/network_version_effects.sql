WITH RECURSIVE results AS (
    SELECT DISTINCT id, test_name, probe_asn, test_version,
        (NOT coalesce(test_keys.success, test_keys.body_length_match))::INT AS y
    FROM measurements
    WHERE test_name IS NOT NULL AND probe_asn IS NOT NULL AND test_version IS NOT NULL
        AND y IS NOT NULL
), fitted AS (
    SELECT test_name, probe_asn, test_version, y, avg(y) OVER (PARTITION BY test_name) AS m,
        0 AS step, 0::DOUBLE AS of_network, 0::DOUBLE AS of_version
    FROM results
    UNION ALL
    SELECT test_name, probe_asn, test_version, y, m, step + 1,
        if(step % 2 = 0,
            sum(y - m - of_version) OVER network / (count(*) OVER network + 10), of_network),
        if(step % 2 = 1,
            sum(y - m - of_network) OVER build / (count(*) OVER build + 10), of_version)
    FROM fitted
    WHERE step < 30
    WINDOW network AS (PARTITION BY test_name, probe_asn),
        build AS (PARTITION BY test_name, test_version)
)
SELECT test_name, 'network' AS kind, probe_asn AS name, count(*) AS outcome_count,
    max(m + of_network) AS adjusted_rate
FROM fitted WHERE step = 30 GROUP BY ALL
UNION ALL
SELECT test_name, 'version', test_version, count(*), max(m + of_version)
FROM fitted WHERE step = 30 GROUP BY ALL
