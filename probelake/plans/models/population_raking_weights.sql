-- uses: facts, country_people
WITH RECURSIVE cells AS (
    SELECT probe_cc, test_name, people, count(*) AS fact_count
    FROM facts JOIN country_people USING (probe_cc)
    WHERE year = 2019 AND people > 0
    GROUP BY ALL
), raked AS (
    SELECT probe_cc, test_name, fact_count, 0 AS step, 1::DOUBLE AS weight,
        sum(fact_count) OVER () * people
            / (SELECT sum(people) FROM (SELECT DISTINCT probe_cc, people FROM cells))
            AS country_target,
        sum(fact_count) OVER () / count(DISTINCT test_name) OVER () AS test_target
    FROM cells
    UNION ALL
    SELECT probe_cc, test_name, fact_count, step + 1,
        weight * if(
            step % 2 = 0,
            country_target / sum(weight * fact_count) OVER (PARTITION BY probe_cc),
            test_target / sum(weight * fact_count) OVER (PARTITION BY test_name)
        ),
        country_target, test_target
    FROM raked
    WHERE step < 40
)
SELECT probe_cc, test_name, fact_count, weight FROM raked WHERE step = 40
