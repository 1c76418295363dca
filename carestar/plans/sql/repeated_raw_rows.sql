-- Rows per raw table and file, and rows repeating an earlier row's data fields
-- (ordered by load time, then file; one of several tied rows counts as the first).
WITH d AS (
  SELECT 'drug_data' AS table_name, source_file,
         row_number() OVER (PARTITION BY prscrbr_npi, prscrbr_last_org_name, prscrbr_first_name,
           prscrbr_city, prscrbr_state_abrvtn, prscrbr_state_fips, prscrbr_type, prscrbr_type_src,
           brnd_name, gnrc_name, tot_clms, tot_30day_fills, tot_day_suply, tot_drug_cst, tot_benes,
           ge65_sprsn_flag, ge65_tot_clms, ge65_tot_30day_fills, ge65_tot_drug_cst, ge65_tot_day_suply,
           ge65_bene_sprsn_flag, ge65_tot_benes ORDER BY load_time, source_file) AS n
  FROM drug_data
  UNION ALL
  SELECT 'hospital_cost', source_file,
         row_number() OVER (PARTITION BY rpt_rec_num, provider_ccn, facility_name, street_address, city,
           state_code, zip_code, county, medicare_cbsa_number, rural_versus_urban, fiscal_year_begin_date,
           fiscal_year_end_date, type_of_control, number_of_beds, total_bed_days_available,
           total_days_title_xviii, total_days_total, total_discharges_title_xviii, total_discharges_total,
           inpatient_revenue, outpatient_revenue, total_patient_revenue, less_contractual,
           net_patient_revenue, less_total_operating, net_income_from_service, net_income,
           drg_amounts_other_than, total_ime_payment, allowable_dsh_percentage, cost_to_charge_ratio
           ORDER BY load_time, source_file)
  FROM hospital_cost
  UNION ALL
  SELECT 'icd_codes', source_file,
         row_number() OVER (PARTITION BY icd_code, description ORDER BY load_time, source_file)
  FROM icd_codes
  UNION ALL
  SELECT 'bundle_docs', source_file,
         row_number() OVER (PARTITION BY raw_json ORDER BY load_time, source_file)
  FROM bundle_docs)
SELECT table_name, source_file, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_rows
FROM d GROUP BY table_name, source_file
