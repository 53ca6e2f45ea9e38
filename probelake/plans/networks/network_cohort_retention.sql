WITH active AS (
    SELECT DISTINCT probe_asn, date_trunc('quarter', measurement_start_time)::DATE AS quarter_start
    FROM lake_facts
    WHERE probe_asn IS NOT NULL AND measurement_start_time IS NOT NULL
), members AS (
    SELECT probe_asn, min(quarter_start) AS cohort_start,
        count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM active
    GROUP BY probe_asn
)
SELECT cohort_start, date_diff('quarter', cohort_start, quarter_start)::INT AS quarters_since,
    count(*) AS active_networks, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (probe_asn)
GROUP BY cohort_start, quarters_since, cohort_size
