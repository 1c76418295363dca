-- Per prescription measure: values present and values that are not plain numbers.
WITH v AS (
  SELECT 'tot_clms' AS measure, tot_clms AS value FROM drug_data
  UNION ALL SELECT 'tot_drug_cst', tot_drug_cst FROM drug_data
  UNION ALL SELECT 'tot_benes', tot_benes FROM drug_data),
b AS (
  SELECT measure, value,
         value IS NOT NULL AND NOT (regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                    AND TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL
                                    AND abs(TRY_CAST(trim(value) AS DOUBLE)) < 1e38) AS bad
  FROM v)
SELECT measure, CAST(count(value) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE bad AND trim(value) = '*') AS BIGINT) AS suppressed,
       CAST(count(*) FILTER (WHERE bad AND regexp_matches(value, '[A-Za-z]')) AS BIGINT) AS words,
       CAST(count(*) FILTER (WHERE bad AND regexp_matches(value, '[0-9],[0-9]')) AS BIGINT) AS thousands_separators,
       CAST(count(*) FILTER (WHERE bad AND contains(value, '$')) AS BIGINT) AS currency
FROM b GROUP BY measure
