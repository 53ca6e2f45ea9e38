-- uses: outcomes
WITH monthly AS (
    SELECT test_name, probe_cc, date_trunc('month', measurement_start_time)::DATE AS month_start,
        count(*) AS n, count(*) FILTER (NOT ok) AS failures
    FROM outcomes
    GROUP BY ALL
)
SELECT test_name, probe_cc, this.month_start, this.n AS outcome_count,
    this.failures / this.n AS failure_rate, sum(past.n)::BIGINT AS baseline_count,
    sum(past.failures) / sum(past.n) AS baseline_rate,
    4 * (this.failures * sum(past.n) - sum(past.failures) * this.n) >= this.n * sum(past.n)
        AS is_spike
FROM monthly AS this
JOIN monthly AS past USING (test_name, probe_cc)
WHERE date_diff('month', past.month_start, this.month_start) BETWEEN 1 AND 12
GROUP BY test_name, probe_cc, this.month_start, this.n, this.failures
HAVING this.n >= 5 AND baseline_count >= 5
