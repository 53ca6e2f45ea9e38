WITH attempts AS (
    SELECT DISTINCT id, probe_cc, test_keys.transport_name, test_keys.tor_progress
    FROM measurements
    WHERE test_name = 'vanilla_tor' AND test_keys.tor_progress BETWEEN 0 AND 100
)
SELECT DISTINCT probe_cc, transport_name, tor_progress,
    count(*) OVER (PARTITION BY probe_cc, transport_name, tor_progress) AS ended_here,
    count(*) OVER downwards AS reached, cume_dist() OVER downwards AS reached_share
FROM attempts
WINDOW downwards AS (PARTITION BY probe_cc, transport_name ORDER BY tor_progress DESC)
