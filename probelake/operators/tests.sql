-- The tests that are loaded.
SELECT unnest(['http_requests', 'meek_fronted_requests_test', 'psiphon', 'tor', 'vanilla_tor'])
    AS test_name
