WITH RECURSIVE sent AS (
    SELECT DISTINCT id, report_id FROM measurements
), links AS (
    SELECT DISTINCT a.report_id, b.report_id AS other
    FROM sent AS a JOIN sent AS b ON a.id = b.id AND a.report_id <> b.report_id
), reached AS (
    SELECT report_id, other FROM links
    UNION
    SELECT reached.report_id, links.other FROM reached JOIN links ON links.report_id = reached.other
)
SELECT report_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
