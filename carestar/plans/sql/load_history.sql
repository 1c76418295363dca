-- Per table and file: rows loaded in the 24 hours up to 2026-06-30 00:00 UTC.
WITH raw AS (
  SELECT 'drug_data' AS table_name, source_file, load_time FROM drug_data
  UNION ALL SELECT 'hospital_cost', source_file, load_time FROM hospital_cost
  UNION ALL SELECT 'icd_codes', source_file, load_time FROM icd_codes
  UNION ALL SELECT 'bundle_docs', source_file, load_time FROM bundle_docs)
SELECT table_name, source_file, CAST(count(*) AS BIGINT) AS rows_loaded,
       min(load_time) AS first_load_time, max(load_time) AS last_load_time
FROM raw
WHERE load_time > TIMESTAMPTZ '2026-06-29 00:00:00+00' AND load_time <= TIMESTAMPTZ '2026-06-30 00:00:00+00'
GROUP BY table_name, source_file
