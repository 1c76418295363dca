-- Trimmed codes, chapter from the untrimmed code, loaded severity rule.
SELECT trim(icd_code, ' ') AS icd10_code, trim(description, ' ') AS description,
       left(icd_code, 1) AS chapter,
       CASE WHEN left(icd_code, 1) IN ('I', 'R', 'J') THEN 'HIGH'
            WHEN left(icd_code, 1) IN ('E', 'K', 'M') THEN 'MEDIUM'
            ELSE 'LOW' END AS severity_tier
FROM icd_codes
WHERE icd_code IS NOT NULL
