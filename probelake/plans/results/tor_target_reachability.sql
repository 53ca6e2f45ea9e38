WITH readings AS (
    SELECT DISTINCT id, probe_cc,
        unnest(['dir_port', 'obfs4', 'or_port_dirauth', 'or_port']) AS target_kind,
        unnest([test_keys.dir_port_total, test_keys.obfs4_total, test_keys.or_port_dirauth_total,
                test_keys.or_port_total]) AS total,
        unnest([test_keys.dir_port_accessible, test_keys.obfs4_accessible,
                test_keys.or_port_dirauth_accessible, test_keys.or_port_accessible]) AS accessible
    FROM measurements
    WHERE test_name = 'tor'
)
SELECT probe_cc, target_kind, count(*) FILTER (usable) AS valid_count,
    count(*) FILTER (usable IS NOT TRUE) AS skipped_count,
    coalesce(sum(total) FILTER (usable), 0)::BIGINT AS tried,
    coalesce(sum(accessible) FILTER (usable), 0)::BIGINT AS reached,
    count(*) FILTER (usable AND accessible = 0) AS none_reached,
    reached / nullif(tried, 0) AS reach_rate
FROM (SELECT *, total > 0 AND accessible BETWEEN 0 AND total AS usable FROM readings)
GROUP BY probe_cc, target_kind
