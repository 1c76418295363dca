-- Cost per claim (six decimals, half away from zero) of the 10 costliest rows.
WITH r AS (
  SELECT prscrbr_npi, brnd_name, gnrc_name,
         CAST(CASE WHEN regexp_full_match(trim(tot_drug_cst), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(tot_drug_cst) AS DOUBLE)) AS DECIMAL(38,0)) END AS HUGEINT) AS cost, CAST(CASE WHEN regexp_full_match(trim(tot_clms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(tot_clms) AS DOUBLE)) AS DECIMAL(38,0)) END AS HUGEINT) AS claims
  FROM drug_data),
top AS (
  SELECT * FROM r
  ORDER BY cost DESC NULLS FIRST, prscrbr_npi ASC NULLS LAST, brnd_name ASC NULLS LAST,
           gnrc_name ASC NULLS LAST
  LIMIT 10)
SELECT prscrbr_npi, brnd_name, CAST(cost AS DECIMAL(38,0)) AS cost, CAST(claims AS DECIMAL(38,0)) AS claims,
       CASE WHEN claims IS NULL OR claims = 0 OR cost IS NULL THEN NULL
            ELSE CAST(sign(cost) * sign(claims)
                      * ((2 * abs(cost) * 1000000 + abs(claims)) // (2 * abs(claims))) AS DECIMAL(38,0))
                 / 1000000 END::DECIMAL(38,6) AS cost_per_claim
FROM top
