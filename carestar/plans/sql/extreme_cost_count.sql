-- Raw prescription rows whose parsed cost exceeds ten million.
SELECT CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(tot_drug_cst), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(tot_drug_cst) AS DOUBLE)) AS DECIMAL(38,0)) END > 10000000) AS BIGINT) AS rows_over
FROM drug_data
