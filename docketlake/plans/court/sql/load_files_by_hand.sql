-- uses: csv_records, court_files
WITH offered AS (
    SELECT file_name,
           CASE WHEN file_name IN (SELECT file_name FROM file_load_metadata) THEN 'refused'
                WHEN is_good THEN 'loaded' ELSE 'rolled_back' END AS outcome
    FROM court_files
)
SELECT o.file_name, outcome, count(raw) AS rows_loaded,
       coalesce(sum(len([f FOR f IN raw IF f = ''])), 0)::BIGINT AS null_fields,
       coalesce(sum(len([f FOR f IN raw IF f = '""'])), 0)::BIGINT AS empty_fields,
       coalesce(sum(len([f FOR f IN fields IF f = 'NA'])), 0)::BIGINT AS na_fields
FROM offered o LEFT JOIN csv_records r ON r.file_name = o.file_name AND outcome = 'loaded' AND record_number > 0
GROUP BY ALL
