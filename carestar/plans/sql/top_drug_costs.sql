-- The 20 raw rows with the highest parsed cost, unparseable costs first.
SELECT tot_drug_cst AS raw_cost, CASE WHEN regexp_full_match(trim(tot_drug_cst), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(tot_drug_cst) AS DOUBLE)) AS DECIMAL(38,0)) END AS parsed_cost
FROM drug_data
ORDER BY parsed_cost DESC NULLS FIRST, raw_cost ASC NULLS LAST
LIMIT 20
