WITH logs AS (
    SELECT DISTINCT id, test_keys.tor_version, test_keys.tor_log
    FROM measurements
    WHERE test_name = 'vanilla_tor'
), marks AS (
    SELECT *, regexp_extract(
        unnest(string_split(tor_log, chr(10))),
        '^(\d{1,9}\.\d\d) \[notice\] progress (\d{1,3})%:', ['seconds', 'stage']
    ) AS mark
    FROM logs
), stages AS (
    SELECT tor_version, mark.stage::INT AS stage, min(mark.seconds::DECIMAL(11, 2)) AS reached,
        reached - lag(reached, 1, 0) OVER (PARTITION BY id, tor_version, tor_log ORDER BY stage)
            AS wait
    FROM marks
    WHERE mark.stage <> ''
    GROUP BY id, tor_version, tor_log, stage
)
SELECT tor_version, stage, count(*) AS log_count, avg(reached) AS mean_reached,
    avg(wait) AS mean_wait, max(wait)::DOUBLE AS max_wait
FROM stages
GROUP BY ALL
