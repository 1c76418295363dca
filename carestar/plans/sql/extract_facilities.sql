-- Facility attributes per cost report, beds parsed as a plain whole number.
SELECT provider_ccn, facility_name, state_code, type_of_control,
       CASE WHEN regexp_full_match(trim(number_of_beds), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(trim(number_of_beds) AS DOUBLE)) AS DECIMAL(38,0)) END AS number_of_beds
FROM hospital_cost
