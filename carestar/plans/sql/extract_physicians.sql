-- Distinct prescribers; the name is NULL when either part is NULL.
SELECT DISTINCT prscrbr_npi AS npi,
       prscrbr_first_name || ' ' || prscrbr_last_org_name AS prscrbr_name,
       prscrbr_type, prscrbr_state_abrvtn AS prscrbr_state
FROM drug_data
