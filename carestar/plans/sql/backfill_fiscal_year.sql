-- Every cost report with the year of its strictly parsed fiscal year-end date.
SELECT rpt_rec_num, provider_ccn, fiscal_year_end_date,
       CASE WHEN regexp_full_match(fiscal_year_end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND TRY_CAST(lpad(split_part(fiscal_year_end_date, '/', 3), 4, '0') || '-' ||
                          lpad(split_part(fiscal_year_end_date, '/', 1), 2, '0') || '-' ||
                          lpad(split_part(fiscal_year_end_date, '/', 2), 2, '0') AS DATE) IS NOT NULL
            THEN CAST(split_part(fiscal_year_end_date, '/', 3) AS INTEGER) END AS fiscal_year,
       load_time, source_file
FROM hospital_cost
