-- uses: country_people
-- The ten most populous countries and the unknown one.
(SELECT probe_cc FROM country_people WHERE year = 2019 ORDER BY people DESC, probe_cc LIMIT 10)
UNION SELECT 'ZZ'
