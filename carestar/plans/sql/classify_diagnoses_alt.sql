-- Alternative preview rule, no trimming or filtering.
SELECT icd_code, description, left(icd_code, 1) AS chapter,
       CASE WHEN left(icd_code, 1) IN ('A', 'B', 'C') THEN 'HIGH'
            WHEN left(icd_code, 1) IN ('D', 'E', 'F', 'G', 'H') THEN 'MED'
            ELSE 'LOW' END AS severity_tier
FROM icd_codes
