WITH logs AS (
    SELECT DISTINCT id, test_keys.success, test_keys.tor_log
    FROM measurements
    WHERE test_name = 'vanilla_tor'
), warnings AS (
    SELECT log, success, line[strpos(line, '[warn]') + 6:] AS warning
    FROM (SELECT logs AS log, success, unnest(string_split(tor_log, chr(10))) AS line FROM logs)
    WHERE contains(line, '[warn]')
)
SELECT trim(regexp_replace(regexp_replace(warning, '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ')
        AS template,
    count(*) AS line_count, count(DISTINCT log) AS log_count,
    count(DISTINCT log) FILTER (NOT success) AS failed_logs
FROM warnings
WHERE template <> ''
GROUP BY ALL
