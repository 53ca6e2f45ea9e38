-- uses: tests
-- Every field of every test's schema, with its kind. Base fields have no owner.
SELECT test_name, kind, if(owner IS NULL, '', 'test_keys.') || unnest(names) AS field
FROM tests
JOIN (
    VALUES
        (NULL, 'text', ['id', 'test_name', 'test_version', 'probe_cc', 'probe_asn',
                        'report_filename', 'report_id']),
        (NULL, 'date', ['bucket_date']),
        (NULL, 'time', ['measurement_start_time', 'test_start_time']),
        (NULL, 'double', ['test_runtime']),
        (NULL, 'object', ['test_keys']),
        ('http_requests', 'boolean', ['body_length_match']),
        ('http_requests', 'double', ['body_proportion', 'factor']),
        ('meek_fronted_requests_test', 'boolean', ['success']),
        ('psiphon', 'text', ['failure']),
        ('tor', 'int', ['dir_port_total', 'dir_port_accessible', 'obfs4_total', 'obfs4_accessible',
                        'or_port_dirauth_total', 'or_port_dirauth_accessible', 'or_port_total',
                        'or_port_accessible']),
        ('vanilla_tor', 'boolean', ['success']),
        ('vanilla_tor', 'bigint', ['timeout', 'tor_progress']),
        ('vanilla_tor', 'text', ['error', 'tor_log', 'tor_progress_summary', 'tor_progress_tag',
                                 'tor_version', 'transport_name'])
) AS declared (owner, kind, names) ON coalesce(owner, test_name) = test_name
