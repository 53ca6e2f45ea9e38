-- uses: calendar
-- The months that have a manifest.
SELECT strftime(month_start, '%Y-%m') AS bucket_month
FROM calendar
WHERE bucket_month IN ('2013-01', '2013-05') OR bucket_month >= '2013-09'
