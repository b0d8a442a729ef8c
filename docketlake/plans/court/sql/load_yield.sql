-- uses: curate_cases
SELECT file_name, row_number() OVER (ORDER BY load_started_at DESC NULLS FIRST, load_id DESC) AS position,
       load_started_at, rows_loaded::BIGINT AS source_rows, (SELECT count(*) FROM curate_cases) AS processed_cases
FROM file_load_metadata
WHERE load_status = 'completed'
