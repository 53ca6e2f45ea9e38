-- uses: judged_lines
WITH fetches AS (
    SELECT DISTINCT id, probe_cc, probe_asn, measurement_start_time,
        translate(regexp_extract(doc ->> 'input', '://([^/:?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
        (doc ->> '$.test_keys.body_length_match') = 'false' AS mismatch
    FROM judged_lines
    WHERE test_name = 'http_requests' AND claimed_test = test_name AND bad_fields IS NULL
        AND json_type(doc, '$.input') = 'VARCHAR'
), cells AS (
    SELECT site, probe_cc, count(*) AS fetch_count, count(*) FILTER (mismatch) AS mismatches,
        count(DISTINCT probe_asn) FILTER (mismatch) AS mismatch_networks
    FROM fetches
    WHERE site <> '' AND probe_cc IS NOT NULL AND mismatch IS NOT NULL
    GROUP BY ALL
)
SELECT site, probe_cc, fetch_count, mismatches / fetch_count AS mismatch_rate, mismatch_networks,
    (sum(mismatches) OVER own - mismatches) / nullif(sum(fetch_count) OVER own - fetch_count, 0)
        AS elsewhere_rate
FROM cells
WINDOW own AS (PARTITION BY site)
