-- The population of each country in each year.
SELECT alpha_2 AS probe_cc, year, max(value) AS people
FROM population
JOIN country_codes ON iso_code_3 = alpha_3
WHERE alpha_2 IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
