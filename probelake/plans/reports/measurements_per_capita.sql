-- uses: facts, country_people
SELECT c.probe_cc, c.year, people, count(facts.probe_cc) AS fact_count,
    fact_count * 1000000 / people AS per_million,
    row_number() OVER (PARTITION BY c.year ORDER BY people DESC, c.probe_cc)::INT AS population_rank
FROM country_people AS c
LEFT JOIN facts ON facts.probe_cc = c.probe_cc AND year(measurement_start_time) = c.year
WHERE c.year BETWEEN 2013 AND 2020 AND people > 0
GROUP BY c.probe_cc, c.year, people
