-- uses: judged_lines, unit_keys, reported_countries, tests
WITH screened AS (
    SELECT *, CASE
        WHEN listed IS NULL THEN 'unlisted'
        WHEN doc IS NULL OR bad_fields IS NOT NULL THEN 'malformed'
        WHEN claimed_test IS DISTINCT FROM test_name THEN 'other_test'
    END AS lost
    FROM judged_lines
    LEFT JOIN (SELECT DISTINCT test_name, object_key, true AS listed FROM unit_keys)
        USING (test_name, object_key)
), fates AS (
    SELECT test_name, 1 AS line, coalesce(lost, CASE
        WHEN row_number() OVER (
            PARTITION BY test_name, lost, id, measurement_start_time, test_start_time, probe_cc,
                probe_asn, report_id) > 1 THEN 'repeated'
        WHEN measurement_start_time IS NULL THEN 'no_time'
        WHEN probe_cc IN (FROM reported_countries) THEN 'counted'
        ELSE 'other_country'
    END) AS fate
    FROM screened
)
SELECT test_name, fate, count(line) AS line_count
FROM (
    SELECT test_name, unnest([
        'unlisted', 'malformed', 'other_test', 'repeated', 'no_time', 'other_country', 'counted'
    ]) AS fate
    FROM tests
)
LEFT JOIN fates USING (test_name, fate)
GROUP BY ALL
