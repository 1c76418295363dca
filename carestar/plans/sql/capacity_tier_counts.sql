-- KPI rows, staffed beds and facilities per state and capacity tier. One load
-- of the facility dimension makes every report a current version, each report
-- with a parseable bed count becomes one capacity row per version of its CCN,
-- and each capacity row meets every raw report of that CCN; the state is the
-- facility version's. Integer arithmetic keeps each half-up rounding exact.
WITH r AS (
  SELECT provider_ccn, state_code,
         CAST(CASE WHEN regexp_full_match(trim(number_of_beds), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(round(CAST(trim(number_of_beds) AS DOUBLE)) AS DECIMAL(38,0)) END AS HUGEINT) AS beds
  FROM hospital_cost),
rep AS (
  SELECT provider_ccn, beds, (6 * beds + 4) // 8 AS occupied FROM r WHERE beds IS NOT NULL),
pct AS (
  SELECT provider_ccn, beds,
         CASE WHEN beds = 0 THEN NULL
              ELSE ((((2 * occupied * 1000000 + beds) // (2 * beds)) + 50) // 100 + 50) // 100 END AS pct
  FROM rep),
fact AS (
  SELECT v.provider_ccn, v.state_code, p.beds, p.pct
  FROM pct p JOIN r v ON p.provider_ccn = v.provider_ccn),
kpi AS (
  SELECT fact.* FROM fact LEFT JOIN r raw ON fact.provider_ccn = raw.provider_ccn)
SELECT state_code,
       CASE WHEN pct >= 85 THEN 'OVER CAPACITY' WHEN pct >= 70 THEN 'OPTIMAL'
            WHEN pct >= 50 THEN 'UNDER UTILIZED' ELSE 'CRITICAL' END AS capacity_tier,
       CAST(count(*) AS BIGINT) AS kpi_rows, CAST(sum(beds) AS DECIMAL(38,0)) AS staffed_beds,
       CAST(count(DISTINCT provider_ccn) AS BIGINT) AS distinct_facilities
FROM kpi GROUP BY ALL
