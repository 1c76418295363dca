-- Drug-mart roll-up per specialty and drug type (the mart as in drug_analytics).
WITH num AS (
  SELECT d.brnd_name, d.gnrc_name, p.prscrbr_type, p.prscrbr_state,
         CASE WHEN regexp_full_match(trim(d.tot_clms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(round(CAST(trim(d.tot_clms) AS DOUBLE)) AS DECIMAL(38,0)) END AS clms,
         CASE WHEN regexp_full_match(trim(d.tot_drug_cst), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(round(CAST(trim(d.tot_drug_cst) AS DOUBLE)) AS DECIMAL(38,0)) END AS cost
  FROM drug_data d
  LEFT JOIN (SELECT DISTINCT prscrbr_npi AS npi,
                    prscrbr_first_name || ' ' || prscrbr_last_org_name AS prscrbr_name,
                    prscrbr_type, prscrbr_state_abrvtn AS prscrbr_state FROM drug_data) p
    ON d.prscrbr_npi = p.npi),
mart AS (
  SELECT brnd_name AS brand_name, gnrc_name AS generic_name, prscrbr_type AS specialty,
         prscrbr_state AS state, CASE WHEN brnd_name = gnrc_name THEN 'GENERIC' ELSE 'BRANDED' END AS drug_type,
         sum(clms) AS total_claims, sum(cost) AS total_cost
  FROM num GROUP BY ALL)
SELECT specialty, drug_type, CAST(sum(total_claims) AS DECIMAL(38,0)) AS total_claims,
       CAST(sum(total_cost) AS DECIMAL(38,0)) AS total_cost,
       CAST(count(DISTINCT {'b': brand_name, 'g': generic_name}) AS BIGINT) AS drugs
FROM mart GROUP BY specialty, drug_type
