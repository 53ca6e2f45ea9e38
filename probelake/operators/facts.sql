-- Each test's stored facts, once.
SELECT DISTINCT * EXCLUDE (bucket_month) FROM lake_facts
