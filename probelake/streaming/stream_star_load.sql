-- uses: unit_facts
SELECT * FROM unit_facts
