WITH failures AS (
    SELECT DISTINCT id, probe_cc, probe_asn,
        coalesce(nullif(translate(
            trim(split_part(test_keys.failure, ':', 1), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ''), 'unspecified') AS reason
    FROM measurements
    WHERE test_name = 'psiphon' AND test_keys.failure IS NOT NULL
)
SELECT probe_cc, reason, count(*) AS failure_count, count(DISTINCT probe_asn) AS network_count,
    failure_count / sum(failure_count) OVER (PARTITION BY probe_cc) AS share
FROM failures
GROUP BY probe_cc, reason
