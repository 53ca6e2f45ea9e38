SELECT DISTINCT start_time, hour, day, weekday, week, month, year
FROM lake_times
WHERE test_name = 'http_requests' AND bucket_month BETWEEN '2016-01' AND '2017-06' AND year = 2016
