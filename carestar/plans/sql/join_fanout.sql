-- Raw prescription rows before and after the left join to distinct prescribers.
WITH p AS (SELECT DISTINCT prscrbr_npi AS npi,
                  prscrbr_first_name || ' ' || prscrbr_last_org_name AS prscrbr_name,
                  prscrbr_type, prscrbr_state_abrvtn AS prscrbr_state
           FROM drug_data)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM drug_data) AS rows_before,
       (SELECT CAST(count(*) AS BIGINT) FROM drug_data d LEFT JOIN p ON d.prscrbr_npi = p.npi) AS rows_after
