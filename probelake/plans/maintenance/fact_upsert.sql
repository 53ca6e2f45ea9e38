-- uses: tests
WITH candidates AS (
    SELECT test_name, id, measurement_start_time, test_start_time, probe_cc, probe_asn, report_id,
        bucket_month, false AS incoming
    FROM lake_facts
    UNION
    SELECT test_name, id, measurement_start_time, test_start_time, probe_cc, probe_asn, report_id,
        bucket_month, true
    FROM measurements SEMI JOIN tests USING (test_name)
), ranked AS (
    SELECT *,
        (measurement_start_time, test_start_time, probe_cc, probe_asn, report_id, bucket_month)
            AS content,
        row_number() OVER (
            PARTITION BY test_name, id
            ORDER BY bucket_month DESC, incoming DESC, measurement_start_time DESC NULLS LAST,
                test_start_time DESC NULLS LAST, probe_cc DESC NULLS LAST,
                probe_asn DESC NULLS LAST, report_id DESC NULLS LAST
        ) AS place
    FROM candidates
    WHERE id IS NOT NULL
), former AS (
    SELECT test_name, id, arg_min(content, place) AS former_content, count(*) AS stored_rows
    FROM ranked
    WHERE NOT incoming
    GROUP BY ALL
)
SELECT ranked.* EXCLUDE (incoming, content, place),
    CASE
        WHEN stored_rows IS NULL THEN 'inserted'
        WHEN content IS NOT DISTINCT FROM former_content THEN 'kept'
        ELSE 'updated'
    END AS action
FROM ranked
LEFT JOIN former USING (test_name, id)
WHERE place = 1
