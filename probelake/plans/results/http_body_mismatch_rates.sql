WITH fetched AS (
    SELECT DISTINCT id, probe_cc, measurement_start_time, test_keys.body_length_match AS matches,
        test_keys.body_proportion AS proportion
    FROM measurements
    WHERE test_name = 'http_requests' AND measurement_start_time IS NOT NULL
)
SELECT probe_cc, year(measurement_start_time)::INT AS year,
    count(*) FILTER (matches) AS match_count, count(*) FILTER (NOT matches) AS mismatch_count,
    count(*) FILTER (matches IS NULL) AS unknown_count,
    mismatch_count / nullif(match_count + mismatch_count, 0) AS mismatch_rate,
    avg(proportion) FILTER (proportion BETWEEN 0 AND 1) AS mean_proportion
FROM fetched
GROUP BY probe_cc, year
