-- The first day of every month of the covered period.
SELECT unnest(generate_series(DATE '2013-01-01', DATE '2020-06-01', INTERVAL 1 MONTH))::DATE
    AS month_start
