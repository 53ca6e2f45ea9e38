-- uses: facts
WITH counts AS (
    SELECT probe_cc, year(measurement_start_time)::INT AS year, probe_asn, count(*) AS fact_count
    FROM facts
    WHERE probe_cc IS NOT NULL AND probe_asn IS NOT NULL AND measurement_start_time IS NOT NULL
    GROUP BY ALL
)
SELECT probe_cc, year,
    row_number() OVER (place ORDER BY fact_count DESC, probe_asn)::INT AS network_rank,
    probe_asn, fact_count, fact_count / sum(fact_count) OVER place AS share,
    count(*) OVER place AS network_count
FROM counts
WINDOW place AS (PARTITION BY probe_cc, year)
QUALIFY network_rank <= 3
