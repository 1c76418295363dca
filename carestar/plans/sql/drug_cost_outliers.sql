-- The 10 highest parsed costs above one hundred million.
WITH r AS (SELECT CASE WHEN regexp_full_match(trim(tot_drug_cst), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(tot_drug_cst) AS DOUBLE)) AS DECIMAL(38,0)) END AS parsed_cost, tot_clms, tot_benes, brnd_name, gnrc_name, prscrbr_npi
           FROM drug_data)
SELECT * FROM r WHERE parsed_cost > 100000000
ORDER BY parsed_cost DESC, prscrbr_npi ASC NULLS LAST, brnd_name ASC NULLS LAST, gnrc_name ASC NULLS LAST,
         tot_clms ASC NULLS LAST, tot_benes ASC NULLS LAST
LIMIT 10
