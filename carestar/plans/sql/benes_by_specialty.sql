-- Beneficiaries per specialty from the drug mart (one prescriber load, all current).
WITH p AS (SELECT DISTINCT prscrbr_npi AS npi,
                  prscrbr_first_name || ' ' || prscrbr_last_org_name AS prscrbr_name,
                  prscrbr_type, prscrbr_state_abrvtn AS prscrbr_state FROM drug_data),
mart AS (
  SELECT d.brnd_name, d.gnrc_name, p.prscrbr_type AS specialty, p.prscrbr_state,
         sum(CASE WHEN regexp_full_match(trim(d.tot_benes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(d.tot_benes) AS DOUBLE)) AS DECIMAL(38,0)) END) AS total_benes
  FROM drug_data d LEFT JOIN p ON d.prscrbr_npi = p.npi
  GROUP BY ALL)
SELECT specialty, CAST(sum(total_benes) AS DECIMAL(38,0)) AS total_benes,
       CAST(count(*) AS BIGINT) AS mart_rows
FROM mart GROUP BY specialty
ORDER BY total_benes DESC NULLS FIRST, specialty ASC NULLS LAST
