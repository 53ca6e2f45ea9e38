-- uses: outcomes
WITH daily AS (
    SELECT test_name, probe_cc, measurement_start_time::DATE AS change_day, count(*) AS n,
        count(*) FILTER (NOT ok) AS failures
    FROM outcomes
    GROUP BY ALL
), splits AS (
    SELECT test_name, probe_cc, change_day,
        (sum(n) OVER upwards)::BIGINT - n AS before_count,
        (sum(n) OVER downwards)::BIGINT AS after_count,
        (sum(failures) OVER upwards - failures) / before_count AS before_rate,
        sum(failures) OVER downwards / after_count AS after_rate
    FROM daily
    WINDOW upwards AS (PARTITION BY test_name, probe_cc ORDER BY change_day),
        downwards AS (PARTITION BY test_name, probe_cc ORDER BY change_day DESC)
), best AS (
    SELECT *, before_count * after_count / (before_count + after_count)
        * pow(after_rate - before_rate, 2) AS score
    FROM splits
    WHERE before_count >= 10 AND after_count >= 10 AND before_rate <> after_rate
    QUALIFY score >= max(score) OVER (PARTITION BY test_name, probe_cc) * (1 - 1e-9)
)
SELECT * FROM best QUALIFY change_day = min(change_day) OVER (PARTITION BY test_name, probe_cc)
