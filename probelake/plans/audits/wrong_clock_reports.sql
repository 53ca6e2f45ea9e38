WITH arrivals AS (
    SELECT report_id, id, measurement_start_time, min(bucket_date) AS received_on,
        measurement_start_time::DATE - received_on AS lead,
        lead > 1 OR lead < -1096 AS wrong
    FROM measurements
    WHERE report_id IS NOT NULL AND measurement_start_time IS NOT NULL AND bucket_date IS NOT NULL
    GROUP BY report_id, id, measurement_start_time
)
SELECT report_id, min(received_on) AS received_on, count(*) AS measurement_count,
    count(*) FILTER (wrong) AS wrong_count,
    (min(lead) FILTER (wrong))::INT AS least_days_ahead,
    (max(lead) FILTER (wrong))::INT AS most_days_ahead
FROM arrivals
GROUP BY report_id
HAVING wrong_count > 0
