-- Landed, loaded and pending files per feed.
WITH loaded AS (
  SELECT DISTINCT 'MUP_CSV' AS feed, source_file FROM drug_data
  UNION SELECT DISTINCT 'Cost_csv', source_file FROM hospital_cost
  UNION SELECT DISTINCT 'icd_text', source_file FROM icd_codes
  UNION SELECT DISTINCT 'json_file', source_file FROM bundle_docs)
SELECT f.feed, CAST(count(*) AS BIGINT) AS files_landed,
       CAST(count(l.source_file) AS BIGINT) AS files_loaded,
       CAST(count(*) - count(l.source_file) AS BIGINT) AS files_pending,
       CAST(coalesce(sum(CASE WHEN l.source_file IS NULL THEN f.size_bytes END), 0) AS BIGINT) AS bytes_pending
FROM landed_files f LEFT JOIN loaded l ON f.feed = l.feed AND f.file_path = l.source_file
GROUP BY f.feed
