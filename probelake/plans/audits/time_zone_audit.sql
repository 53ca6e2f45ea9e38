WITH tried AS (
    SELECT *, start_time + to_hours(shift) AS t
    FROM (SELECT *, unnest(range(-12, 15)) AS shift FROM lake_times WHERE start_time IS NOT NULL)
), per_shift AS (
    SELECT test_name, bucket_month, shift, count(*) AS checked_rows,
        count(*) FILTER (
            hour = hour(t) AND day = day(t) AND weekday = dayofweek(t) + 1 AND week = week(t)
            AND month = month(t) AND year = year(t)
        ) AS fitting
    FROM tried
    GROUP BY ALL
)
SELECT test_name, bucket_month, checked_rows,
    max(checked_rows - fitting) FILTER (shift = 0) AS wrong_rows,
    max(shift::INT) FILTER (fitting = checked_rows) AS shift_hours
FROM per_shift
GROUP BY ALL
