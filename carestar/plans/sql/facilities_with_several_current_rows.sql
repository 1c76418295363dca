-- CCNs with more than one current facility version after two loads: reports
-- loaded before 2025-01-01 UTC, then the rest. A first-load version stays
-- current unless a second-load report of its CCN differs in control type or
-- bed count; second-load reports are inserted when their CCN has no current
-- version left (or is NULL).
WITH src AS (
  SELECT provider_ccn, type_of_control,
         CASE WHEN regexp_full_match(trim(number_of_beds), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(round(CAST(trim(number_of_beds) AS DOUBLE)) AS DECIMAL(38,0)) END AS beds,
         load_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS first_load
  FROM hospital_cost),
r1 AS (SELECT * FROM src WHERE first_load),
r2 AS (SELECT * FROM src WHERE NOT first_load),
survivors AS (
  SELECT * FROM r1
  WHERE provider_ccn IS NULL OR NOT EXISTS (
    SELECT 1 FROM r2 WHERE r2.provider_ccn = r1.provider_ccn
      AND (r2.type_of_control IS DISTINCT FROM r1.type_of_control OR r2.beds IS DISTINCT FROM r1.beds))),
inserted AS (
  SELECT * FROM r2
  WHERE provider_ccn IS NULL
     OR provider_ccn NOT IN (SELECT provider_ccn FROM survivors WHERE provider_ccn IS NOT NULL)),
cur AS (SELECT provider_ccn FROM survivors UNION ALL SELECT provider_ccn FROM inserted)
SELECT provider_ccn, CAST(count(*) AS BIGINT) AS current_rows
FROM cur GROUP BY provider_ccn HAVING count(*) > 1
ORDER BY current_rows DESC, provider_ccn ASC NULLS LAST
