-- Drug mart: sums of per-row rounded numbers by drug and prescriber attributes.
WITH p AS (SELECT DISTINCT prscrbr_npi AS npi,
                  prscrbr_first_name || ' ' || prscrbr_last_org_name AS prscrbr_name,
                  prscrbr_type, prscrbr_state_abrvtn AS prscrbr_state
           FROM drug_data)
SELECT d.brnd_name AS brand_name, d.gnrc_name AS generic_name, p.prscrbr_type AS specialty,
       p.prscrbr_state AS state,
       CASE WHEN d.brnd_name = d.gnrc_name THEN 'GENERIC' ELSE 'BRANDED' END AS drug_type,
       CAST(sum(CASE WHEN regexp_full_match(trim(d.tot_clms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(d.tot_clms) AS DOUBLE)) AS DECIMAL(38,0)) END) AS DECIMAL(38,0)) AS total_claims,
       CAST(sum(CASE WHEN regexp_full_match(trim(d.tot_drug_cst), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(d.tot_drug_cst) AS DOUBLE)) AS DECIMAL(38,0)) END) AS DECIMAL(38,0)) AS total_cost,
       CAST(sum(CASE WHEN regexp_full_match(trim(d.tot_benes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(d.tot_benes) AS DOUBLE)) AS DECIMAL(38,0)) END) AS DECIMAL(38,0)) AS total_benes
FROM drug_data d LEFT JOIN p ON d.prscrbr_npi = p.npi
GROUP BY ALL
