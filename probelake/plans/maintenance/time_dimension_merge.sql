-- uses: tests
WITH instants AS (
    SELECT start_time AS t FROM lake_times
    UNION
    SELECT unnest([measurement_start_time, test_start_time])
    FROM measurements SEMI JOIN tests USING (test_name)
), utc AS (
    SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day,
        dayofweek(t)::INT + 1 AS weekday, week(t)::INT AS week, month(t)::INT AS month,
        year(t)::INT AS year
    FROM instants
    WHERE t IS NOT NULL
), wrong AS (
    SELECT start_time, hour, day, weekday, week, month, year FROM lake_times
    EXCEPT SELECT * FROM utc
)
SELECT *,
    CASE
        WHEN start_time IN (SELECT start_time FROM wrong) THEN 'corrected'
        WHEN start_time IN (SELECT start_time FROM lake_times) THEN 'kept'
        ELSE 'inserted'
    END AS action
FROM utc
