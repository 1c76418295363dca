-- Occupancy estimate and tier per report with a parseable bed count, in whole
-- units; integer arithmetic keeps each half-away-from-zero rounding exact.
WITH r AS (
  SELECT rpt_rec_num, provider_ccn, CAST(CASE WHEN regexp_full_match(trim(number_of_beds), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(number_of_beds) AS DOUBLE)) AS DECIMAL(38,0)) END AS HUGEINT) AS beds
  FROM hospital_cost),
o AS (
  SELECT *, (6 * beds + 4) // 8 AS occupied FROM r WHERE beds IS NOT NULL),
p AS (
  SELECT *, CASE WHEN beds = 0 THEN NULL
                 ELSE ((((2 * occupied * 1000000 + beds) // (2 * beds)) + 50) // 100 + 50) // 100 END AS pct
  FROM o)
SELECT rpt_rec_num, provider_ccn, CAST(beds AS DECIMAL(38,0)) AS staffed_beds,
       CAST(occupied AS DECIMAL(38,0)) AS occupied_beds, CAST(pct AS DECIMAL(38,0)) AS occupancy_pct,
       CASE WHEN pct >= 85 THEN 'OVER CAPACITY' WHEN pct >= 70 THEN 'OPTIMAL'
            WHEN pct >= 50 THEN 'UNDER UTILIZED' ELSE 'CRITICAL' END AS capacity_tier
FROM p
