SELECT file_name, md5(content) AS file_hash,
       count(*) OVER (PARTITION BY content) AS copies,
       first(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS first_file,
       file_name <> first_file AS is_duplicate
FROM intake_files
WHERE file_name LIKE 'Court Data%.csv'
