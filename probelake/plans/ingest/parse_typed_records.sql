-- uses: judged_lines
WITH records AS (
    SELECT *,
        if(test_name = 'http_requests', json_extract(doc, 'test_keys'), NULL) AS web,
        if(test_name = 'meek_fronted_requests_test', json_extract(doc, 'test_keys'), NULL) AS meek,
        if(test_name = 'psiphon', json_extract(doc, 'test_keys'), NULL) AS psiphon,
        if(test_name = 'tor', json_extract(doc, 'test_keys'), NULL) AS tor,
        if(test_name = 'vanilla_tor', json_extract(doc, 'test_keys'), NULL) AS vanilla
    FROM judged_lines
    WHERE bad_fields IS NULL AND claimed_test = test_name
)
SELECT object_key, line_no, id, (doc ->> 'bucket_date')::DATE AS bucket_date, test_name,
    measurement_start_time, test_start_time, (doc ->> 'test_runtime')::DOUBLE AS test_runtime,
    doc ->> 'test_version' AS test_version, probe_cc, probe_asn, report_filename, report_id,
    (web ->> 'body_length_match')::BOOLEAN AS body_length_match,
    (web ->> 'body_proportion')::DOUBLE AS body_proportion,
    (web ->> 'factor')::DOUBLE AS factor,
    (coalesce(meek, vanilla) ->> 'success')::BOOLEAN AS success,
    psiphon ->> 'failure' AS failure,
    (tor ->> 'dir_port_total')::INT AS dir_port_total,
    (tor ->> 'dir_port_accessible')::INT AS dir_port_accessible,
    (tor ->> 'obfs4_total')::INT AS obfs4_total,
    (tor ->> 'obfs4_accessible')::INT AS obfs4_accessible,
    (tor ->> 'or_port_dirauth_total')::INT AS or_port_dirauth_total,
    (tor ->> 'or_port_dirauth_accessible')::INT AS or_port_dirauth_accessible,
    (tor ->> 'or_port_total')::INT AS or_port_total,
    (tor ->> 'or_port_accessible')::INT AS or_port_accessible,
    vanilla ->> 'error' AS error,
    (vanilla ->> 'timeout')::BIGINT AS timeout,
    vanilla ->> 'tor_log' AS tor_log,
    (vanilla ->> 'tor_progress')::BIGINT AS tor_progress,
    vanilla ->> 'tor_progress_summary' AS tor_progress_summary,
    vanilla ->> 'tor_progress_tag' AS tor_progress_tag,
    vanilla ->> 'tor_version' AS tor_version,
    vanilla ->> 'transport_name' AS transport_name
FROM records
