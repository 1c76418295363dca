-- Data lines of CSV files whose quoting is broken.
SELECT source_file, line_no, line
FROM feed_lines
WHERE source_file LIKE '%.csv' AND line_no > 1
  AND NOT regexp_full_match(line, '("[^"]*(""[^"]*)*"|([^",][^,]*)?)(,("[^"]*(""[^"]*)*"|([^",][^,]*)?))*')
