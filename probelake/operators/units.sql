-- uses: tests, months
-- Every test in every month.
SELECT unnest((SELECT list(test_name) FROM tests)) AS test_name, bucket_month FROM months
