-- uses: csv_records
SELECT file_name, modified_at, strlen(content) AS file_size_bytes, is_good, records
FROM intake_files
JOIN (SELECT file_name, bool_and(quotes_close AND (record_number = 0 OR len(fields) = 29)) AS is_good,
             count(*) - 1 AS records
      FROM csv_records GROUP BY file_name) USING (file_name)
WHERE file_name LIKE 'Court Data%.csv'
