-- uses: unit_records
-- The fact table that a load gives each unit.
SELECT DISTINCT * EXCLUDE (object_key, report_filename) FROM unit_records
