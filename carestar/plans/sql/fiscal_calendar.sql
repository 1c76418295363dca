-- Distinct strictly parsed fiscal year-end dates with calendar parts.
WITH d AS (
  SELECT DISTINCT make_date(CAST(split_part(fiscal_year_end_date, '/', 3) AS INTEGER),
                            CAST(split_part(fiscal_year_end_date, '/', 1) AS INTEGER),
                            CAST(split_part(fiscal_year_end_date, '/', 2) AS INTEGER)) AS calendar_date
  FROM hospital_cost
  WHERE regexp_full_match(fiscal_year_end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND TRY_CAST(lpad(split_part(fiscal_year_end_date, '/', 3), 4, '0') || '-' ||
                 lpad(split_part(fiscal_year_end_date, '/', 1), 2, '0') || '-' ||
                 lpad(split_part(fiscal_year_end_date, '/', 2), 2, '0') AS DATE) IS NOT NULL)
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       strftime(calendar_date, '%b') AS month_name, false AS is_holiday
FROM d
